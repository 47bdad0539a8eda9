"""Pieces of DuckDB SQL shared by the reference SQL constants of the queries.

The constants state what a query returns in a second engine; tests run them
with DuckDB over the same tables and compare.  The pieces spell out the
library's definitions: a valid number, the current version of a record, the
points and their min-max scaling.
"""

from centrum.schema import FEATURES

# White space trimmed around cells: space, tab, LF, CR, FF, VT.
WS = "chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)"
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def num(col: str) -> str:
    """The cell as a double when it is a valid finite number, else NULL."""
    t = f"trim({col}, {WS})"
    return (f"(CASE WHEN regexp_full_match({t}, '{NUMBER}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def all_valid(prefix: str = "") -> str:
    return " AND ".join(f"{num(prefix + c)} IS NOT NULL" for c in FEATURES)


CURRENT = """current AS (
  SELECT * FROM flight_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1
)"""

POINTS = f"""points AS (
  SELECT record_id, [{", ".join(num(c) for c in FEATURES)}] AS features
  FROM current WHERE {all_valid()}
)"""

SCALED = f"""stats AS (
  SELECT {", ".join(f"min(features[{i + 1}]) AS lo{i}, max(features[{i + 1}]) AS hi{i}" for i in range(len(FEATURES)))}
  FROM points
), scaled AS (
  SELECT record_id, [{", ".join(
    f"CASE WHEN hi{i} = lo{i} THEN 0.5 ELSE (features[{i + 1}] - lo{i}) / (hi{i} - lo{i}) END" for i in range(len(FEATURES)))}] AS features
  FROM points, stats
)"""


def sqdist(a: str, b: str, d: int = len(FEATURES)) -> str:
    """Squared Euclidean distance of two lists, added in dimension order."""
    return " + ".join(f"({a}[{i}] - {b}[{i}]) * ({a}[{i}] - {b}[{i}])" for i in range(1, d + 1))


def seed_centres(file_name: str) -> str:
    """``centres(cluster, center)`` of the single run of a seed file."""
    return f"""centres AS (
  SELECT (c.i - 1)::INTEGER AS cluster,
         list_transform(string_split(c.txt, ','), lambda v: CAST(v AS DOUBLE)) AS center
  FROM seed_lines,
       LATERAL (SELECT unnest(string_split(split_part(trim(line, {WS}), '@', 2), '~')) AS txt,
                       unnest(range(1, len(string_split(split_part(trim(line, {WS}), '@', 2), '~')) + 1)) AS i) c
  WHERE file_name = '{file_name}'
)"""


def seed_runs(file_name: str) -> str:
    """``runs(run_id, k, centers)`` of the well-formed lines of a seed file, in line order."""
    return f"""seed_parsed AS (
  SELECT line_no, t,
         CASE WHEN regexp_full_match(t, '[0-9]+@.*') THEN TRY_CAST(split_part(t, '@', 1) AS BIGINT) END AS label,
         string_split(substr(t, strpos(t, '@') + 1), '~') AS cs
  FROM (SELECT line_no, trim(line, {WS}) AS t FROM seed_lines WHERE file_name = '{file_name}')
), runs AS (
  SELECT (row_number() OVER (ORDER BY line_no) - 1)::INTEGER AS run_id, label::INTEGER AS k,
         list_transform(cs, lambda c: list_transform(string_split(c, ','), lambda v: CAST(trim(v, {WS}) AS DOUBLE))) AS centers
  FROM seed_parsed
  WHERE label IS NOT NULL AND label BETWEEN 1 AND 2147483647 AND substr(t, strpos(t, '@') + 1) <> ''
    AND list_bool_and(list_transform(cs, lambda c: list_bool_and(list_transform(string_split(c, ','),
          lambda v: regexp_full_match(trim(v, {WS}), '{NUMBER}') AND isfinite(TRY_CAST(trim(v, {WS}) AS DOUBLE))))))
    AND len(list_distinct(list_transform(cs, lambda c: len(string_split(c, ','))))) = 1
)"""

