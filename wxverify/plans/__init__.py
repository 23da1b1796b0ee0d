"""Jobs and report queries over a data root.

Each public function here takes ``(spark, root)`` (plus keyword parameters
with the standard defaults in ``wxverify.plans.defaults``), reads the stored
tables under ``root`` and returns a DataFrame; job functions also write.
"""
