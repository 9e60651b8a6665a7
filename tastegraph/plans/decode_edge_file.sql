WITH kept AS (
  SELECT line_id, regexp_split_to_array(regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[ \t\r\n]+') AS names
  FROM name_edges WHERE NOT regexp_full_match(line, '[ \t\r\n]*') AND NOT starts_with(line, '#')),
edges AS (SELECT line_id, names[1] AS src, names[2] AS dst FROM kept WHERE len(names) = 2),
sides AS (SELECT line_id, 0 AS side, src AS name FROM edges UNION ALL SELECT line_id, 1, dst FROM edges),
firsts AS (SELECT name, min(line_id * 2 + side) AS pos FROM sides GROUP BY name),
dictionary AS (SELECT name, CAST(row_number() OVER (ORDER BY pos) - 1 AS BIGINT) AS id FROM firsts)
SELECT e.line_id, e.src AS src_name, CAST(d.id AS VARCHAR) AS dst
FROM edges e JOIN dictionary d ON e.dst = d.name
