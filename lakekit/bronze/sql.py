"""What the bronze queries return, stated in DuckDB's SQL. The tests compare the two."""

from lakekit.functions.sql import fingerprint_sql, time_of

_ISO_FORMAT = "%Y-%m-%dT%H:%M:%SZ"

# The non-blank landed lines; `doc` is null unless the line is a JSON object.
LANDED_OBJECTS = r"""
SELECT *, CASE WHEN json_valid(raw_payload) AND regexp_matches(raw_payload, '^\s*\{')
               THEN raw_payload END AS doc
FROM landing_events
WHERE regexp_matches(raw_payload, '\S')
"""

# The non-blank landed lines with their declared fields and the rules that they break.
VALIDATED_EVENTS = f"""
WITH typed AS (
    SELECT *,
           CASE WHEN json_type(doc, 'id') = 'VARCHAR' THEN doc ->> 'id' END AS id,
           {time_of("(doc ->> 'event_time')", _ISO_FORMAT)} AS event_time,
           {time_of("(doc ->> 'updated_at')", _ISO_FORMAT)} AS updated_at,
           CASE WHEN json_type(doc, 'status') = 'VARCHAR' THEN doc ->> 'status' END AS status,
           CASE WHEN json_type(doc, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END AS amount,
           CASE WHEN json_type(doc, 'customer_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> 'customer_id' AS BIGINT) END AS customer_id
    FROM ({LANDED_OBJECTS})
)
SELECT *,
       CASE WHEN doc IS NULL
              OR (id IS NULL AND (doc ->> 'id') IS NOT NULL)
              OR (event_time IS NULL AND (doc ->> 'event_time') IS NOT NULL)
              OR (updated_at IS NULL AND (doc ->> 'updated_at') IS NOT NULL)
              OR (status IS NULL AND (doc ->> 'status') IS NOT NULL)
              OR (amount IS NULL AND (doc ->> 'amount') IS NOT NULL)
              OR (customer_id IS NULL AND (doc ->> 'customer_id') IS NOT NULL)
            THEN ['schema']
            ELSE if(id <> '', [], ['id'])
              || if(event_time IS NOT NULL, [], ['event_time'])
              || if(amount >= 0, [], ['amount'])
       END AS failed
FROM typed
"""

QUARANTINED_EVENTS = f"""
SELECT source_file AS _source_file, raw_payload, failed AS _failed_rules,
       'Failed validation rules' AS _quarantine_reason
FROM ({VALIDATED_EVENTS})
WHERE len(failed) > 0
"""

REPLAYED_EVENTS = f"""
SELECT CASE failed WHEN [] THEN 'ingested' WHEN ['amount'] THEN 'released' ELSE 'quarantined' END
           AS outcome,
       source_file AS _source_file, if(outcome = 'quarantined', NULL, id) AS id,
       if(outcome = 'quarantined', NULL, event_time) AS event_time,
       if(outcome = 'quarantined', NULL, amount) AS amount
FROM ({VALIDATED_EVENTS})
"""

INFERRED_EVENT_FIELDS = f"""
WITH named AS (
    SELECT ingestion_date, doc, unnest(list_distinct(json_keys(doc))) AS field_name
    FROM ({LANDED_OBJECTS})
), kinds AS (
    SELECT ingestion_date, field_name, nullif(json_type(doc, '/' || field_name), 'NULL') AS kind
    FROM named
)
SELECT field_name,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            ELSE 'string' END AS data_type,
       count(kind) AS value_count,
       min(ingestion_date) AS first_seen
FROM kinds
GROUP BY field_name
"""

INGESTED_ACTIVITY = "SELECT *, 'activity' AS _source_name FROM events"

_TRANSACTION_JSON = {
    "transaction_id": "transaction_id",
    "transaction_date": "to_json(transaction_date)",
    "product_id": "product_id",
    "category": "to_json(category)",
    "merchant_id": "merchant_id",
    "region": "to_json(region)",
    "channel": "to_json(channel)",
    "amount": "amount",
    "customer_id": "customer_id",
    "status": "to_json(status)",
}

TRANSACTION_HASHES = f"""
SELECT transaction_id, {fingerprint_sql(_TRANSACTION_JSON)} AS _record_hash FROM transactions_silver
"""

INVALID_STORED_EVENTS = """
SELECT id, event_time, amount, _source_file, _record_hash,
       if(id <> '', [], ['id']) || if(event_time IS NOT NULL, [], ['event_time'])
           || if(amount >= 0 AND NOT isnan(amount), [], ['amount']) AS _failed_rules
FROM events_bronze
WHERE len(_failed_rules) > 0
"""

REDELIVERED_EVENTS = """
SELECT _record_hash, count(*) AS deliveries, count(DISTINCT _source_file) AS file_count,
       min(_ingestion_timestamp) AS first_ingested, max(_ingestion_timestamp) AS last_ingested,
       first(_source_file ORDER BY _ingestion_timestamp, _source_file) AS first_file
FROM events_bronze
GROUP BY _record_hash
HAVING count(*) > 1
"""
