"""DuckDB SQL reference queries for ``day_files``."""

from sparkrisk.plans.shared_sql import FIELD_NAMES, FIELDS, IS_COMPLETE, strict_cast_sql

_TYPED_COLUMNS = ", ".join(
    f"{strict_cast_sql(name, f'parts[{i}]')} AS {name}"
    for i, name in enumerate(FIELD_NAMES, 1)
)
_DATA_LINES = f"""
SELECT *, {_TYPED_COLUMNS}
FROM (SELECT *, string_split(line_text, ',') AS parts FROM day_file_lines)
WHERE file_name LIKE '%.txt' AND replace(line_text, ' ', '') != '' AND line_text NOT LIKE '#%'
"""

COMPLETE_LINES = (
    f"SELECT line_id, file_name, {FIELDS} FROM ({_DATA_LINES}) WHERE {IS_COMPLETE}"
)

TYPED_LINES = f"SELECT file_name, {FIELDS} FROM ({_DATA_LINES})"

NEW_FILE_REPORT = f"""
WITH files AS (
    SELECT DISTINCT file_name,
        split_part(file_name, '.', 1) IN (SELECT split_part(object_key, '.', 1) FROM result_objects) AS done
    FROM day_file_lines WHERE file_name LIKE '%.txt'
)
SELECT file_name,
    CASE WHEN done THEN 'skipped' ELSE 'cleaned' END AS status,
    CASE WHEN NOT done THEN count(line_id) END AS rows_before,
    CASE WHEN NOT done THEN count(DISTINCT transaction_id) FILTER ({IS_COMPLETE}) END AS rows_after
FROM files LEFT JOIN ({_DATA_LINES}) USING (file_name)
GROUP BY file_name, done
"""

REJECTED_LINES = f"""
WITH flagged AS (SELECT *, [{", ".join(f"{name} IS NULL" for name in FIELD_NAMES)}] AS bad FROM ({_DATA_LINES}))
SELECT line_id, file_name, line_text,
    list_sum(bad::INT[])::INT AS bad_fields,
    {list(FIELD_NAMES)}[list_position(bad, true)] AS first_bad_field,
    CASE WHEN len(parts) < list_position(bad, true) THEN 'absent'
         WHEN parts[list_position(bad, true)] = '' THEN 'empty'
         ELSE 'malformed' END AS reason
FROM flagged WHERE list_contains(bad, true)
"""

MERGED_TRANSACTIONS = f"""
SELECT {FIELDS}, file_name FROM ({COMPLETE_LINES})
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name DESC, line_id DESC) = 1
"""

CLEANED_FILE_SUMMARY = f"""
SELECT file_name, count(DISTINCT transaction_id) AS n_rows,
    min(transaction_id) AS min_transaction_id, max(transaction_id) AS max_transaction_id
FROM ({COMPLETE_LINES}) GROUP BY file_name
"""
