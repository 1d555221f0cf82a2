SELECT * FROM {{upsert_plan_state}} AS state
