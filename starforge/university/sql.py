"""DuckDB reference queries for the university directory outputs, used in tests."""

from __future__ import annotations

_COLUMNS = "country, alpha_two_code, name, state_province, domains, web_pages"

_RESPONSE_ARRAYS = """(
    SELECT * FROM (
        SELECT response_id, fetched_at, json_extract(document, '$[*]') AS elements
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document
              FROM university_responses)
        WHERE json_type(document) = 'ARRAY')
    WHERE len(list_filter(elements, lambda e: json_type(e) = 'OBJECT')) = len(elements))"""

TYPED_RECORDS = f"""
    SELECT response_id, fetched_at, element_no, e ->> 'country' AS country,
           e ->> 'alpha_two_code' AS alpha_two_code, e ->> 'name' AS name,
           e ->> 'state-province' AS state_province,
           (e -> 'domains')::VARCHAR[] AS domains, (e -> 'web_pages')::VARCHAR[] AS web_pages
    FROM (SELECT response_id, fetched_at, generate_subscripts(elements, 1) AS element_no,
                 unnest(elements) AS e
          FROM {_RESPONSE_ARRAYS})"""

_FLAT_RECORDS = f"""(
    SELECT response_id, fetched_at, element_no, coalesce(country, '') AS country,
           coalesce(alpha_two_code, '') AS alpha_two_code, coalesce(name, '') AS name,
           coalesce(state_province, '') AS state_province,
           coalesce(array_to_string(domains, ', '), '') AS domains,
           coalesce(array_to_string(web_pages, ', '), '') AS web_pages
    FROM ({TYPED_RECORDS}))"""

_TOO_LONG_COUNTS = f"""(
    SELECT response_id, count(*) AS n FROM {_FLAT_RECORDS}
    WHERE length(alpha_two_code) > 2
       OR greatest(length(country), length(name), length(state_province)) > 255
    GROUP BY ALL)"""

LOADABLE_ROWS = f"""
    SELECT * REPLACE ([domains] AS domains, [web_pages] AS web_pages)
    FROM {_FLAT_RECORDS} ANTI JOIN {_TOO_LONG_COUNTS} USING (response_id)"""

UNIVERSITY_RESPONSE_CHECK = f"""
    SELECT response_id,
           CASE WHEN body IS NULL THEN 'no_body' WHEN elements IS NULL THEN 'malformed'
                WHEN n > 0 THEN 'too_long' ELSE 'ok' END AS status,
           len(elements) AS n_records,
           CASE WHEN elements IS NOT NULL THEN coalesce(n, 0) END AS n_too_long
    FROM university_responses
    LEFT JOIN {_RESPONSE_ARRAYS} USING (response_id)
    LEFT JOIN {_TOO_LONG_COUNTS} USING (response_id)"""

_MAX_ID = "(SELECT coalesce(max(id), 0) FROM university_table)"

UNIVERSITY_LOAD = f"""
    SELECT id, {_COLUMNS} FROM university_table
    UNION ALL
    SELECT {_MAX_ID} + row_number() OVER (ORDER BY response_id, element_no), {_COLUMNS}
    FROM ({LOADABLE_ROWS})"""

UNIVERSITY_UPSERT = f"""
    WITH winners AS MATERIALIZED (
        SELECT {_COLUMNS} FROM ({LOADABLE_ROWS}) WHERE name <> ''
        QUALIFY row_number() OVER (
            PARTITION BY country, name
            ORDER BY fetched_at DESC, response_id DESC, element_no DESC) = 1)
    SELECT id, {_COLUMNS}, 'kept' AS outcome
    FROM university_table ANTI JOIN winners USING (country, name)
    UNION ALL
    SELECT t.id, w.*,
           if(row(t.alpha_two_code, t.state_province, t.domains, t.web_pages) IS DISTINCT FROM
              row(w.alpha_two_code, w.state_province, w.domains, w.web_pages), 'updated', 'kept')
    FROM university_table t JOIN winners w ON t.country = w.country AND t.name = w.name
    UNION ALL
    SELECT {_MAX_ID} + row_number() OVER (ORDER BY country, name), {_COLUMNS}, 'inserted'
    FROM winners ANTI JOIN university_table USING (country, name)"""


def _format_list_sql(column: str) -> str:
    entries_sql = (
        f"list_transform({column}, lambda e: coalesce('''' || e || '''', 'None'))"
    )
    return f"""
        CASE WHEN {column} IS NULL THEN ''
             ELSE '[' || coalesce(array_to_string({entries_sql}, ', '), '') || ']' END AS {column}"""


UNIVERSITY_EXPORT = f"""
    SELECT coalesce(country, '') AS country, coalesce(alpha_two_code, '') AS alpha_two_code,
           coalesce(name, '') AS name, coalesce(state_province, '') AS state_province,
           {_format_list_sql("domains")}, {_format_list_sql("web_pages")}
    FROM university_table"""

UNIVERSITY_CSV_TO_JSON = f"SELECT {_COLUMNS} FROM {_FLAT_RECORDS}"

DATABASE_APPEND_AND_SCAN = f"""
    SELECT {_COLUMNS} FROM university_table UNION ALL SELECT {_COLUMNS} FROM university_table"""

DOMAINS_BY_ROW = """
    SELECT DISTINCT id, lower(trim(piece, ' ')) AS domain
    FROM (SELECT id, unnest(string_split(entry, ',')) AS piece
          FROM (SELECT id, unnest(domains) AS entry FROM university_table))
    WHERE domain <> ''"""

UNIVERSITY_COUNTRY_SUMMARY = f"""
    SELECT coalesce(country, '') AS country, count(DISTINCT id) AS n_rows,
           count(DISTINCT nullif(name, '')) AS n_institutions,
           count(DISTINCT nullif(state_province, '')) AS n_provinces,
           count(DISTINCT domain) AS n_domains
    FROM university_table LEFT JOIN ({DOMAINS_BY_ROW}) USING (id)
    GROUP BY ALL"""

UNIVERSITY_DOMAIN_GROUPS = f"""
    WITH RECURSIVE spokes AS MATERIALIZED (
        SELECT id, min(id) OVER (PARTITION BY domain) AS hub FROM ({DOMAINS_BY_ROW})),
    links AS MATERIALIZED (
        SELECT id AS here, hub AS there FROM spokes UNION SELECT hub, id FROM spokes),
    reached(origin, id) AS (
        SELECT id, id FROM university_table
        UNION
        SELECT origin, there FROM reached JOIN links ON here = id WHERE there > origin)
    SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT id, min(origin) AS group_id FROM reached GROUP BY id)"""
