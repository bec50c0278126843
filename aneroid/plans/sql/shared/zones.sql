SELECT abbreviation, time_zone_name,
    CASE WHEN word LIKE '+%' THEN '+ ' || word[2:] ELSE '- ' || word END AS offset_text,
    try_cast(word AS INT) * CASE WHEN word LIKE '+%' THEN 1 ELSE -1 END AS utc_offset
FROM (SELECT *, string_split(utc_offset, ' ')[-1] AS word FROM raw_time_zones)
WHERE regexp_full_match(word, '\+?\d\d?')
