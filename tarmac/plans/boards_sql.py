"""Reference SQL (DuckDB dialect) for board cleaning and link following, used to test the Spark plans."""

_FIELDS = ["predicted_departure", "flight_id", "destination", "airline", "aircraft_id",
           "time_of_departure", "board_date"]
_RAW = _FIELDS[:5] + ["spacer"] + _FIELDS[5:]


def _present(c: str, missing=("''",)) -> str:
    return f"({c} IS NOT NULL AND " + " AND ".join(f"{c} <> {m}" for m in missing) + ")"


_COLS = ", ".join(["board_file", "line_no"] + _FIELDS)
_COUNT = " + ".join(f"CAST({_present(c)} AS INT)" for c in _FIELDS)

DROP_BLANK_ROWS_SQL = (
    f"SELECT {', '.join(_RAW)}, board_file, line_no FROM board_csv WHERE "
    + " OR ".join(_present(c) for c in _RAW)
)

DROP_SPARSE_ROWS_SQL = f"SELECT {_COLS} FROM board_csv WHERE {_COUNT} >= 2"

DROP_INCOMPLETE_ROWS_SQL = (
    f"SELECT {_COLS} FROM board_csv WHERE "
    + " AND ".join(_present(c, ("''", "'N/A'")) for c in _FIELDS)
)

CLEAN_BOARD_SQL = (
    f"SELECT {_COLS} FROM board_csv WHERE ("
    + " OR ".join(_present(c) for c in _RAW) + f") AND {_COUNT} >= 3"
)

FOLLOW_LINKS_SQL = """
SELECT l.file_name, l.name, l.link, p.page_id,
       CASE WHEN p.url = l.link THEN '' ELSE substr(p.url, length(l.link) + 2) END AS section,
       p.fetched_at
FROM airport_lists l JOIN web_pages p
  ON p.url = l.link OR starts_with(p.url, l.link || '/')
WHERE l.link IS NOT NULL
"""

SCRAPE_TARGETS_SQL = """
WITH links AS (SELECT DISTINCT link FROM airport_lists WHERE link IS NOT NULL AND file_name LIKE '%.csv'),
targets AS (
  SELECT link, section, CASE WHEN section = '' THEN link ELSE link || '/' || section END AS url
  FROM links, (VALUES (''), ('departures'), ('weather'), ('reviews')) s(section)
)
SELECT link, section, t.url, count(p.page_id) AS fetches, max(p.fetched_at) FILTER (WHERE p.html <> '') AS last_stored_at
FROM targets t LEFT JOIN web_pages p ON p.url = t.url GROUP BY ALL
"""
