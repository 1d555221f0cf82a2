SELECT * FROM {{ingest_submission_payloads}} AS ingested
