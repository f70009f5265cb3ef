"""SQL fragments, in DuckDB's dialect, that restate the ingest rules.

The jobs themselves run on Spark; these statements are independent
restatements of what some of them return, over the same tables registered as
views under their names, and the tests compare the two.
"""

# Snapshot files with name-derived attributes and the header check.
SNAPSHOT_FILES_CTE = r"""
snap_files AS (
  SELECT file_id, path, name, modified_at,
         try_cast(substr(name, 1, 4) AS INTEGER) AS file_year,
         substr(name, 1, 4) || '-' || substr(name, 6, 2) AS file_month,
         list_contains(hdr, 'last_updated') AS has_last_updated,
         list_contains(hdr, 'station_id') AND list_contains(hdr, 'num_bikes_available')
           AND list_contains(hdr, 'num_docks_available') AND list_contains(hdr, 'last_updated')
           AS has_required_columns
  FROM (
    SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name,
           list_transform(string_split(header, ','), lambda x: trim(x)) AS hdr
    FROM status_files
  )
  WHERE suffix(name, '_STATIONS.csv')
)"""

_NUM = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _numeric(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), {_NUM}) THEN try_cast(trim({x}) AS DOUBLE) END)"


def _whole(x: str) -> str:
    v = _numeric(x)
    return f"coalesce({v} = floor({v}), false)"


def _null_count(x: str) -> str:
    return f"({x} IS NULL OR upper(trim({x})) IN ('', 'NA', 'NAN', 'NULL', 'N/A'))"


def _valid_count(x: str) -> str:
    v = _numeric(x)
    return f"({_null_count(x)} OR ({_whole(x)} AND {v} BETWEEN -2147483648 AND 2147483647))"


def _count(x: str) -> str:
    return f"(CASE WHEN NOT {_null_count(x)} AND {_valid_count(x)} THEN CAST({_numeric(x)} AS INTEGER) END)"


NORMALIZED_ID = r"""(CASE WHEN trim(station_id) IS NULL OR trim(station_id) = '' THEN NULL
      WHEN regexp_full_match(trim(station_id), '[0-9]+(\.0*)?')
        THEN regexp_replace(regexp_replace(trim(station_id), '\.0*$', ''), '^0+([0-9])', '\1')
      ELSE trim(station_id) END)"""

# Every line of a snapshot file, typed, with its reject reason (null when clean).
CLASSIFIED_CTE = (
    SNAPSHOT_FILES_CTE
    + r""",
classified AS (
  SELECT b.file_id, f.path, f.file_year, f.file_month, b.station_id AS raw_station_id,
         """
    + NORMALIZED_ID.replace("station_id", "b.station_id")
    + r""" AS station_id,
         """
    + _count("b.num_bikes_available")
    + """ AS num_bikes_available,
         """
    + _count("b.num_docks_available")
    + """ AS num_docks_available,
         CASE WHEN """
    + _whole("b.last_updated")
    + " THEN make_timestamp(CAST("
    + _numeric("b.last_updated")
    + """ AS BIGINT) * 1000000) END AS last_updated,
         CASE WHEN NOT f.has_required_columns THEN 'missing_column'
              WHEN """
    + NORMALIZED_ID.replace("station_id", "b.station_id")
    + """ IS NULL THEN 'null_station_id'
              WHEN NOT """
    + _whole("b.last_updated")
    + """ THEN 'bad_last_updated'
              WHEN NOT """
    + _valid_count("b.num_bikes_available")
    + " OR NOT "
    + _valid_count("b.num_docks_available")
    + """ THEN 'bad_count'
         END AS reason
  FROM bike_status b JOIN snap_files f ON b.file_id = f.file_id
),
clean AS (
  SELECT station_id, num_bikes_available, num_docks_available, last_updated, file_id, file_year
  FROM classified WHERE reason IS NULL
)"""
)

# Training split (files named for 2021 or 2022) and test split (2023 or 2024, in the test period).
SPLITS_CTE = (
    CLASSIFIED_CTE
    + r""",
train_rows AS (
  SELECT c.* FROM clean c JOIN snap_files f USING (file_id)
  WHERE contains(f.name, '2021') OR contains(f.name, '2022')
),
test_rows AS (
  SELECT c.* FROM clean c JOIN snap_files f USING (file_id)
  WHERE (contains(f.name, '2023') OR contains(f.name, '2024'))
    AND c.last_updated >= TIMESTAMP '2023-01-01 00:00:00'
    AND c.last_updated < TIMESTAMP '2024-04-01 00:00:00'
)"""
)

# Activity of training stations, the top 100 and the feature tables of both splits.
FEATURES_CTE = (
    SPLITS_CTE
    + r""",
train_changes AS (
  SELECT station_id,
         abs(num_bikes_available - lag(num_bikes_available) OVER (
           PARTITION BY station_id ORDER BY last_updated, num_bikes_available NULLS FIRST,
                    num_docks_available NULLS FIRST)) AS d
  FROM train_rows
),
activity AS (
  SELECT station_id, CAST(coalesce(sum(d), 0) AS BIGINT) AS activity
  FROM train_changes GROUP BY station_id
),
top_stations AS (
  SELECT station_id, activity,
         CAST(row_number() OVER (ORDER BY activity DESC, station_id) AS INTEGER) AS rank
  FROM activity ORDER BY activity DESC, station_id LIMIT 100
),
dictionary AS (
  SELECT station_id, CAST(row_number() OVER (ORDER BY station_id) - 1 AS INTEGER) AS station_encoded
  FROM (SELECT DISTINCT station_id FROM train_rows WHERE station_id IN (SELECT station_id FROM top_stations))
),
train_lagged AS (
  SELECT r.station_id, r.num_bikes_available, r.num_docks_available, r.last_updated,
    CAST(lag(num_bikes_available, 1) OVER w AS DOUBLE) AS lag_1,
    CAST(lag(num_bikes_available, 2) OVER w AS DOUBLE) AS lag_2,
    CAST(lag(num_bikes_available, 3) OVER w AS DOUBLE) AS lag_3,
    CAST(lead(num_bikes_available, 6) OVER w AS DOUBLE) AS target
  FROM train_rows r WHERE r.station_id IN (SELECT station_id FROM top_stations)
  WINDOW w AS (PARTITION BY station_id ORDER BY last_updated, num_bikes_available NULLS FIRST,
               num_docks_available NULLS FIRST)
),
test_lagged AS (
  SELECT r.station_id, r.num_bikes_available, r.num_docks_available, r.last_updated,
    CAST(lag(num_bikes_available, 1) OVER w AS DOUBLE) AS lag_1,
    CAST(lag(num_bikes_available, 2) OVER w AS DOUBLE) AS lag_2,
    CAST(lag(num_bikes_available, 3) OVER w AS DOUBLE) AS lag_3,
    CAST(lead(num_bikes_available, 6) OVER w AS DOUBLE) AS target
  FROM test_rows r WHERE r.station_id IN (SELECT station_id FROM top_stations)
  WINDOW w AS (PARTITION BY station_id ORDER BY last_updated, num_bikes_available NULLS FIRST,
               num_docks_available NULLS FIRST)
),
train_features AS (
  SELECT l.station_id, num_bikes_available, num_docks_available, last_updated, d.station_encoded,
         CAST(hour(last_updated) AS INTEGER) AS hour, CAST(isodow(last_updated) - 1 AS INTEGER) AS dayofweek,
         CAST(month(last_updated) AS INTEGER) AS month, isodow(last_updated) >= 6 AS weekend,
         lag_1, lag_2, lag_3, target
  FROM train_lagged l JOIN dictionary d USING (station_id)
  WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL AND target IS NOT NULL
),
test_features AS (
  SELECT l.station_id, num_bikes_available, num_docks_available, last_updated, d.station_encoded,
         CAST(hour(last_updated) AS INTEGER) AS hour, CAST(isodow(last_updated) - 1 AS INTEGER) AS dayofweek,
         CAST(month(last_updated) AS INTEGER) AS month, isodow(last_updated) >= 6 AS weekend,
         lag_1, lag_2, lag_3, target
  FROM test_lagged l JOIN dictionary d USING (station_id)
  WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL AND target IS NOT NULL
)"""
)


def with_ctes(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip()
