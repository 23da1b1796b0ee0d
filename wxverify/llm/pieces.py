"""SentencePiece encoding that keeps track of where every piece came from.

A text is first normalised by longest-prefix look-ups in the model's compiled
character map.  For every byte that normalisation emits, the byte of the source
it came from is recorded, so each piece can be projected back to a byte span of
the original text.  Segmentation into pieces is the sentencepiece library's own,
asked once per distinct word of a task where the vocabulary allows it.

Token ids, span starts and span ends are returned packed as little-endian
unsigned 32-bit integers, the layout of token shards:
``numpy.frombuffer(value, "<u4")`` reads them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Rows of results leave a task in batches of about this many bytes.
BATCH_BYTES = 8 << 20
#: Segmented words are forgotten once they take about this much memory; the next text starts afresh.
MEMO_BYTES = 48 << 20

ENCODED_FIELDS = "token_ids binary, span_starts binary, span_ends binary"


def default_model_path() -> str:
    """The 32k piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class CharacterMap:
    """A model's compiled character map: a double-array trie over UTF-8 keys and their replacements."""

    def __init__(self, blob: bytes) -> None:
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = blob[4 + size :]
        self.first_bytes = bytes(b for b in range(1, 256) if self.units and self._child(self._base(0), b) is not None)

    def _base(self, node: int) -> int:
        unit = self.units[node]
        return node ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def _child(self, base: int, byte: int) -> int | None:
        node = base ^ byte
        return node if node < len(self.units) and self.units[node] & 0x800000FF == byte else None

    def longest_prefix(self, data: bytes, at: int) -> tuple[bytes, int] | None:
        """Replacement and length of the longest key that starts at ``at``, if any does."""
        found, base = None, self._base(0)
        for end in range(at, len(data)):
            node = self._child(base, data[end])
            if node is None:
                break
            base = self._base(node)
            if self.units[node] & 0x100:
                found = (self.units[base] & 0x7FFFFFFF, end + 1 - at)
        if found is None:
            return None
        start = found[0]
        return self.replacements[start : self.replacements.index(b"\0", start)], found[1]


class PieceEncoder:
    """Encodes texts with one model, with spans."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece as spm
        from sentencepiece import sentencepiece_model_pb2 as pb

        proto = pb.ModelProto()
        proto.ParseFromString(model)
        self.rules = proto.normalizer_spec
        self.suffix_space = proto.trainer_spec.treat_whitespace_as_suffix
        self.library = spm.SentencePieceProcessor(model_proto=model)
        # The same vocabulary without a normaliser, for text that is normalised already.
        plain = pb.ModelProto()
        plain.CopyFrom(proto)
        plain.normalizer_spec.Clear()
        plain.normalizer_spec.name = "identity"
        for switch in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
            setattr(plain.normalizer_spec, switch, False)
        plain.trainer_spec.treat_whitespace_as_suffix = False
        self.segmenter = spm.SentencePieceProcessor(model_proto=plain.SerializeToString())

        kind = pb.ModelProto.SentencePiece
        self.widths = np.array([1 if p.type == kind.BYTE else len(p.piece.encode()) for p in proto.pieces], np.int64)
        self.unknown = None if proto.trainer_spec.byte_fallback else self.library.unk_id()
        kept = sorted((p.piece for p in proto.pieces if p.type == kind.USER_DEFINED), key=len, reverse=True)
        self.kept = re.compile("|".join(map(re.escape, kept)).encode()) if kept else None
        # Words can be segmented one by one if no piece runs on over a space behind other characters.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces)
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        starts = self.map.first_bytes + bytes({k.encode()[0] for k in kept})
        self.special = re.compile(b"[" + re.escape(starts) + b"]") if starts else None
        self.ids: dict[str, bytes] = {}
        self.sizes: dict[str, bytes] = {}
        self.memo_bytes = 0

    def normalise(self, data: bytes) -> tuple[bytes, np.ndarray]:
        """Normalised bytes, and for each of them and the end the source byte it came from."""
        source = np.arange(len(data) + 1)
        if self.special:
            data, source = self._replace(data, source)
        if self.rules.remove_extra_whitespaces:
            data, source = self._squeeze(data, source)
        if not data:
            return data, source[-1:]
        if self.rules.add_dummy_prefix:
            if self.suffix_space:
                data, source = data + b" ", np.append(source, source[-1])
            else:
                data, source = b" " + data, np.insert(source, 0, source[0])
        if self.rules.escape_whitespaces:
            widths = np.ones(len(source), np.int64)
            widths[:-1][np.frombuffer(data, np.uint8) == 32] = 3
            data, source = data.replace(b" ", SPACE.encode()), np.repeat(source, widths)
        return data, source

    def _replace(self, data: bytes, source: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Apply the character map from left to right; symbols the user defined stay as they are."""
        out, origin, done, at = [], [], 0, 0
        while hit := self.special.search(data, at):
            at = hit.start()
            own = self.kept and self.kept.match(data, at)
            found = None if own else self.map.longest_prefix(data, at) if self.map.units else None
            if found:
                out += [data[done:at], found[0]]
                origin += [source[done:at], np.full(len(found[0]), at)]
                done = at = at + found[1]
            else:
                at = own.end() if own else at + 1
        return b"".join([*out, data[done:]]), np.concatenate([*origin, source[done:]])

    @staticmethod
    def _squeeze(data: bytes, source: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Drop spaces at both ends and all but the first of each run; the end then lies behind the last byte kept."""
        space = np.frombuffer(data, np.uint8) == 32
        keep = ~(space & np.append(True, space[:-1])) if len(data) else space
        if len(data) and keep.any():
            last = np.flatnonzero(~space)[-1] if (~space).any() else -1
            keep[last + 1 :] = False
            stop = source[last + 1]
        else:
            stop = source[-1]
        return np.frombuffer(data, np.uint8)[keep].tobytes(), np.append(source[:-1][keep], stop)

    def learn(self, words: set[str]) -> None:
        """Remember the packed ids of normalised words, and the packed byte width of each piece."""
        if self.memo_bytes > MEMO_BYTES:
            self.ids.clear()
            self.sizes.clear()
            self.memo_bytes = 0
        fresh = list(words.difference(self.ids))
        self.memo_bytes += sum(map(len, fresh)) + 350 * len(fresh)
        found = self.segmenter.encode(fresh, num_threads=1) if fresh else []
        ids = np.fromiter((i for piece in found for i in piece), np.int64)
        sizes = self.widths[ids]
        if self.unknown is not None and (ids == self.unknown).any():
            surfaces = self.segmenter.encode(fresh, out_type=str, num_threads=1)
            sizes = np.fromiter((len(p.encode()) for word in surfaces for p in word), np.int64)
        packed, widths, at = ids.astype("<u4").tobytes(), sizes.astype("<u4").tobytes(), 0
        for word, pieces in zip(fresh, found):
            end = at + 4 * len(pieces)
            self.ids[word], self.sizes[word], at = packed[at:end], widths[at:end], end

    def encode(self, text: str | None) -> tuple[bytes, bytes, bytes]:
        """Packed ids, span starts and span ends, begin and end ids included."""
        data, source = self.normalise((text or "").encode("utf-8", "replace"))
        text = data.decode("utf-8", "replace")
        words = re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", text) if self.by_word else [text] if text else []
        self.learn(set(words))
        ids = b"".join(map(self.ids.__getitem__, words))
        ends = np.cumsum(np.frombuffer(b"".join(map(self.sizes.__getitem__, words)), "<u4"), dtype=np.int64)
        spans = source[np.append(0, ends)] if len(ends) else source[-1:]
        total = source[-1:]
        mark = lambda i: i.to_bytes(4, "little") if i >= 0 else b""
        bos, eos = mark(self.library.bos_id()), mark(self.library.eos_id())
        starts = np.concatenate([[0] * bool(bos), spans[:-1] if len(ends) else [], total if eos else []])
        stops = np.concatenate([[0] * bool(bos), spans[1:] if len(ends) else [], total if eos else []])
        return bos + ids + eos, starts.astype("<u4").tobytes(), stops.astype("<u4").tobytes()

    def decode(self, token_ids: bytes) -> str:
        """The text that packed ids stand for."""
        return self.library.decode(np.frombuffer(token_ids, "<u4").tolist())


def _read_model(model_path: str | None) -> bytes:
    with open(model_path or default_model_path(), "rb") as file:
        return file.read()


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(v) for v in row if isinstance(v, (str, bytes)))
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def encode_documents(
    docs: DataFrame, model_path: str | None = None, keep_text: bool = False, round_trip: bool = False
) -> DataFrame:
    """Token ids and source spans of every whole text.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``token_ids``, ``span_starts`` and ``span_ends``, one row
    per row, and with ``keep_text`` also ``text``.  Begin and end ids are included and have empty spans at either
    end of the text.  A null text is encoded as an empty one: begin and end ids only.  With ``round_trip`` the last
    column tells whether the ids decode to the text again, found by the process that encodes it, with the same model.
    """
    model = _read_model(model_path)
    rows = docs.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    fields = [("doc_id", None), *((n, pa.binary()) for n in ("token_ids", "span_starts", "span_ends"))]
    fields += [("text", pa.string())] * keep_text + [("round_trip", pa.bool_())] * round_trip

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)

        def row(doc_id, text: str | None) -> tuple:
            encoded = encoder.encode(text)
            exact = (encoder.decode(encoded[0]) == (text or ""),) if round_trip else ()
            return doc_id, *encoded, *[text] * keep_text, *exact

        for batch in batches:
            schema = pa.schema([(name, t or batch.column(0).type) for name, t in fields])
            yield from _batches((row(i.as_py(), t.as_py()) for i, t in zip(batch.column(0), batch.column(1))), schema)

    extra = ", text string" * keep_text + ", round_trip boolean" * round_trip
    return rows.mapInArrow(run, f"doc_id {kind}, {ENCODED_FIELDS}{extra}")


def decoded_text(token_ids, model_path: str | None = None):
    """Column expression: the text that packed ``token_ids`` decode to; null for null."""
    model = _read_model(model_path)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import sentencepiece as spm

        library = spm.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            yield pa.array([library.decode(np.frombuffer(v.as_py(), "<u4").tolist()) if v.is_valid else None for v in batch], pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string")(token_ids)


def token_digests(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of the ids and of the text they decode to.

    Two runs over the same corpus, or two versions of a tokenizer, are compared by these without moving tokens.
    ``source_bytes`` is the end of the last span: the length of the text that the pieces cover.
    """
    encoded = encode_documents(docs, model_path)
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decoded_text("token_ids", model_path).cast("binary"), 256).alias("decoded_sha256"),
        F.conv(F.hex(F.reverse(F.substring("span_ends", -4, 4))), 16, 10).cast("long").alias("source_bytes"),
    )
