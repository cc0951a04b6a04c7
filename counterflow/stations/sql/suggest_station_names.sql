-- DuckDB's edit distance counts bytes, so each pair of texts is first respelt with one byte per letter.
WITH pairs AS (
    SELECT request_no, known.site_name, known.direction_out,
        [[lower(trim(asked.site_name, characters)), lower(known.site_name)],
            [lower(trim(asked.direction_out, characters)), lower(known.direction_out)]] AS texts
    FROM (SELECT * FROM station_requests ANTI JOIN site_mapping USING (site_name, direction_out)) asked,
        site_mapping known, white_space
    WHERE abs(length(texts[1][1]) - length(texts[1][2])) <= 2
),
measured AS (
    SELECT *,
        array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes,
        [array_to_string(list_distinct(string_split(two[1] || two[2], '')), '') FOR two IN texts] AS letters,
        [levenshtein(translate(texts[n][1], letters[n], bytes), translate(texts[n][2], letters[n], bytes))::INT
            FOR n IN [1, 2]] AS edits
    FROM pairs
)
SELECT request_no,
    row_number() OVER (PARTITION BY request_no ORDER BY edits, site_name, direction_out)::INT AS suggestion_no,
    site_name, direction_out, edits[1] AS name_distance, edits[2] AS direction_distance
FROM measured WHERE edits[1] <= 2 QUALIFY suggestion_no <= 3
