"""DuckDB reference SQL for the queries in :mod:`modelyard.plans.shapes`."""

MESH_VERTICES_SQL = r"""
WITH files AS (
    SELECT file_path,
           [regexp_extract_all(line, '[^ \t]+') FOR line IN regexp_split_to_array(content, '\r?\n')] AS lines,
           try_cast(lines[2][1] AS INT) AS n
    FROM mesh_files WHERE regexp_full_match(file_path, '[^/]+/(train|test)/[^/]*\.off')
), vertices AS (
    SELECT file_path, unnest(range(n))::INT AS point_no, unnest(lines[3:n + 2]) AS fields
    FROM files
    WHERE lines[1] = ['OFF'] AND regexp_full_match(array_to_string(lines[2], ' '), '\d+ \d+ \d+')
      AND len(lines) - 2 >= n
), numbers AS (
    SELECT *, [try_cast(f AS DOUBLE) FOR f IN fields
               IF regexp_full_match(f, '(?i)nan|[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?')
                  AND NOT isinf(try_cast(f AS DOUBLE))] AS xyz
    FROM vertices
)
SELECT file_path, point_no, xyz[1] AS x, xyz[2] AS y, xyz[3] AS z FROM numbers
QUALIFY bool_and(len(fields) = 3 AND len(xyz) = 3) OVER (PARTITION BY file_path)
"""

POINT_LINES_SQL = (
    f"SELECT file_path, point_no AS line_no, x, y, z FROM ({MESH_VERTICES_SQL})"
)

FINITE_VERTICES_SQL = (
    f"FROM ({MESH_VERTICES_SQL}) WHERE NOT (isnan(x) OR isnan(y) OR isnan(z))"
)

UNIT_SPHERE_POINTS_SQL = f"""
WITH centred AS (
    SELECT file_path, point_no, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy, z - avg(z) OVER w AS dz,
           min([x, y, z]) OVER w = max([x, y, z]) OVER w AS all_equal
    FROM ({FINITE_VERTICES_SQL}) WINDOW w AS (PARTITION BY file_path)
)
SELECT file_path, point_no, dx / radius AS x, dy / radius AS y, dz / radius AS z
FROM (SELECT *, if(all_equal, NULL, max(sqrt(dx * dx + dy * dy + dz * dz)) OVER (PARTITION BY file_path)) AS radius
      FROM centred)
"""

PROMPT_TOKEN_IDS_SQL = """
SELECT request_id, list_resize([49406] || ids || [49407], 77, 49407) AS input_ids,
       [(i < len(ids) + 2)::INT FOR i IN range(77)] AS attention_mask
FROM (SELECT request_id, [('0x' || h)::INT FOR h IN regexp_extract_all(hex(coalesce(text, '')), '..')][1:75] AS ids
      FROM tool_requests WHERE tool = 'shape')
"""
