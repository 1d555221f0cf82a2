WITH ingested AS {{ingest_submission_payloads}}
SELECT CAST(submission_time AS DATE) AS day, responsavel_programa, count(DISTINCT _id) AS n
FROM ingested WHERE submission_time IS NOT NULL GROUP BY 1, 2
