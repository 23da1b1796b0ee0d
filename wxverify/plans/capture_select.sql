SELECT capture_date, slot, arg_max(id, (received_ts, id)) AS id,
       arg_max(att.name, (received_ts, id)) AS attachment_name, arg_max(att.content, (received_ts, id)) AS content
FROM (
  SELECT id, received_ts, CAST(received_ts AS DATE) AS capture_date,
         CASE WHEN hour(received_ts) < 12 THEN 'am' ELSE 'pm' END AS slot,
         list_filter(coalesce(attachments, []), lambda a: ends_with(lower(a.name), '.csv'))[1] AS att
  FROM deliveries
  WHERE starts_with(subject, 'Forecast Export') AND contains(lower(sender), 'fx-robot@vendor-desk.example')
) WHERE att IS NOT NULL
GROUP BY capture_date, slot
