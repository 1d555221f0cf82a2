WITH ingested AS {{ingest_submission_payloads}}
SELECT _id, delivery_id, submission_time, received_at,
  CAST(epoch_us(received_at) - epoch_us(submission_time) AS DOUBLE) / 3600000000.0 AS delay_hours
FROM ingested
WHERE submission_time IS NOT NULL AND CAST(epoch_us(received_at) - epoch_us(submission_time) AS DOUBLE) / 3600000000.0 > 168
