"""DuckDB SQL reference queries for parsing raw feeds into typed tables."""

TYPED_LINES = r"""
WITH checked AS (
    SELECT *, split_part(line, ',', 1) AS name, split_part(line, ',', 2) AS number,
           CASE WHEN len(string_split(line, ',')) != 2 THEN 'field_count'
                WHEN name = '' THEN 'empty_symbol'
                WHEN regexp_full_match(number, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
                     AND isfinite(try_cast(number AS DOUBLE)) THEN 'ok'
                ELSE 'bad_price' END AS status
    FROM ticker_lines
)
SELECT seq, file_name, status, if(status = 'ok', name, NULL) AS symbol,
       if(status = 'ok', try_cast(number AS DOUBLE), NULL) AS price
FROM checked
"""

_PARSED_MESSAGES = """(
    SELECT DISTINCT seq, event_type,
           CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload) = 'OBJECT' THEN payload END
           END AS body
    FROM bus_messages
)"""

TYPED_MESSAGES = f"""
WITH fields AS (
    SELECT *, if(json_type(body, '$.symbol') = 'VARCHAR', body ->> '$.symbol', NULL) AS name,
           if(json_type(body, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(body ->> '$.price' AS DOUBLE), NULL) AS number,
           if(json_type(body, '$.amount') IN ('BIGINT', 'UBIGINT') AND event_type != 'Price',
              try_cast(body ->> '$.amount' AS BIGINT), NULL) AS shares,
           CASE WHEN coalesce(event_type NOT IN ('Price', 'Buy', 'Sell'), true)
                     THEN 'undeclared_type'
                WHEN body IS NULL THEN 'bad_payload'
                WHEN name IS NULL OR NOT coalesce(isfinite(number), false)
                     OR (event_type != 'Price' AND shares IS NULL) THEN 'bad_field' END AS reason
    FROM {_PARSED_MESSAGES}
)
SELECT seq, event_type AS target, reason, name AS symbol, number AS price, shares AS amount
FROM fields WHERE reason IS NULL
UNION ALL
SELECT seq, 'rejects', reason, NULL, NULL, NULL FROM fields WHERE reason IS NOT NULL
"""

FIELD_AUDIT = f"""
WITH messages AS (
    SELECT * FROM {_PARSED_MESSAGES} SEMI JOIN event_fields USING (event_type) WHERE body IS NOT NULL
), fields AS (
    SELECT seq, event_type, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(field.type) END AS json_kind
    FROM messages, json_each(body) AS field
    UNION ALL
    SELECT seq, event_type, field_name, 'missing' FROM messages JOIN event_fields USING (event_type)
    WHERE NOT list_contains(json_keys(body), field_name)
)
SELECT event_type, field_name, json_kind, field_type AS declared_type, count(*) AS messages,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM fields LEFT JOIN event_fields USING (event_type, field_name) GROUP BY ALL
"""

REGISTERED_FIELD_VALUES = f"""
WITH declared AS (
    FROM event_fields
    QUALIFY bool_and(field_type IN ('string', 'double', 'long')) OVER (PARTITION BY event_type)
), fields AS (
    SELECT *, json_type(body -> field_name) AS kind, body ->> field_name AS sent,
           if(field_type = 'string' AND kind = 'VARCHAR', sent, NULL) AS string_value,
           if(field_type = 'double' AND kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND isfinite(try_cast(sent AS DOUBLE)),
              try_cast(sent AS DOUBLE), NULL) AS double_value,
           if(field_type = 'long' AND kind IN ('BIGINT', 'UBIGINT'),
              try_cast(sent AS BIGINT), NULL) AS long_value
    FROM {_PARSED_MESSAGES} LEFT JOIN declared USING (event_type)
), judged AS (
    SELECT *, CASE WHEN field_name IS NULL THEN 'undeclared_type'
                   WHEN body IS NULL THEN 'bad_payload'
                   WHEN bool_or(string_value IS NULL AND double_value IS NULL
                                AND long_value IS NULL) OVER (PARTITION BY seq)
                        THEN 'bad_field' END AS reason
    FROM fields
)
SELECT seq, event_type, field_name, reason, string_value, double_value, long_value
FROM judged WHERE reason IS NULL
UNION SELECT seq, event_type, NULL, reason, NULL, NULL, NULL FROM judged WHERE reason IS NOT NULL
"""
