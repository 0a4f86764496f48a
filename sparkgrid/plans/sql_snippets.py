"""DuckDB expressions shared by the reference SQL of the sensor queries.

They restate the validity rules in DuckDB's dialect so the SQL beside each
query can be read on its own.
"""

# White space trimmed from number and id texts: space, tab, CR, LF.
WS = "' ' || chr(9) || chr(13) || chr(10)"

TRAFFIC_VALID_TIME = (
    "(regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND TRY_CAST(ts_text AS TIMESTAMP) IS NOT NULL)"
)
POLLUTION_VALID_TIME = (
    "(regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
    "AND TRY_CAST(ts_text AS TIMESTAMP) IS NOT NULL)"
)


def int_ok(col: str) -> str:
    return f"(regexp_full_match({col}, '-?[0-9]+') AND TRY_CAST({col} AS BIGINT) IS NOT NULL)"


def decimal_value(col: str) -> str:
    t = f"trim({col}, {WS})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def lenient_time(col: str = "ts_text") -> str:
    t = f"trim({col}, {WS})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?') "
        f"THEN TRY_CAST({t} AS TIMESTAMP) END"
    )
