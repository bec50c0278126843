SELECT fields[1] AS state, fields[2] AS region, fields[3] AS sub_region, fields[4] AS tz_abbreviation
FROM (
    SELECT [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),', 1)] AS fields
    FROM region_lines
    WHERE regexp_full_match(line_text || ',', '(("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),)*'))
WHERE len(fields) >= 4
