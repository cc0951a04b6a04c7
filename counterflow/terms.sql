WITH
-- Readings ---------------------------------------------------------------------------------------
readings AS (
    SELECT *, ts::DATE AS reading_date,
        coalesce(bike_in::DOUBLE, 0) + coalesce(bike_out::DOUBLE, 0) AS total,
        coalesce(foot_in::DOUBLE, 0) + coalesce(foot_out::DOUBLE, 0) AS foot_total
    FROM (
        SELECT row_no, file_name, fk_standort AS station_id, datum AS ts, ost, nord,
            CASE WHEN NOT isnan(velo_in) THEN velo_in END AS bike_in,
            CASE WHEN NOT isnan(velo_out) THEN velo_out END AS bike_out,
            CASE WHEN NOT isnan(fuss_in) THEN fuss_in END AS foot_in,
            CASE WHEN NOT isnan(fuss_out) THEN fuss_out END AS foot_out
        FROM counter_readings)
),
bike_readings AS (
    SELECT * FROM readings WHERE ts IS NOT NULL AND coalesce(bike_in, bike_out) IS NOT NULL
),
day_totals AS (
    SELECT station_id, reading_date, sum(total) AS day_total FROM bike_readings GROUP BY ALL
),
hour_totals AS (
    SELECT station_id, date_trunc('hour', ts) AS hour_start, sum(total) AS total FROM bike_readings GROUP BY ALL
),
series_figures AS (
    SELECT station_id, min(row_no) AS first_row_no, count(*) AS n_points, count(*) - count(ts) AS n_untimed,
        min(ts) AS first_ts, max(ts) AS last_ts, sum(total) AS sum_total, max(total) AS max_total
    FROM readings GROUP BY ALL
),
messages AS (
    SELECT *, coalesce(bike_in::DOUBLE, 0) + coalesce(bike_out::DOUBLE, 0) AS total
    FROM (
        SELECT message_id, received_at, fk_standort AS station_id, datum AS ts,
            CASE WHEN NOT isnan(velo_in) THEN velo_in END AS bike_in,
            CASE WHEN NOT isnan(velo_out) THEN velo_out END AS bike_out,
            count(*) AS n_deliveries
        FROM live_readings GROUP BY ALL)
),
-- Register ---------------------------------------------------------------------------------------
white_space AS (
    SELECT string_agg(chr(code::INT), '') AS characters
    FROM range(1, 12289) AS codes(code)
    WHERE regexp_full_match(chr(code::INT), '[\pZ\x09-\x0d\x1c-\x1f\x85]')
),
entries AS (
    SELECT counter_register.*, id1 AS station_id,
        trim(bezeichnung, characters) AS site_name,
        trim(abkuerzung, characters) AS stripped_code,
        trim(richtung_in, characters) AS inbound,
        trim(richtung_out, characters) AS outbound,
        coalesce(outbound, 'nan') AS direction_out,
        CASE WHEN length(von::VARCHAR) = 14 THEN try_strptime(von::VARCHAR, '%Y%m%d%H%M%S') END AS valid_from,
        CASE WHEN length(bis::VARCHAR) = 14 THEN try_strptime(bis::VARCHAR, '%Y%m%d%H%M%S') END AS valid_to,
        coalesce(valid_to, 'infinity') AS valid_until
    FROM counter_register, white_space
),
site_counters AS (
    SELECT DISTINCT site_name, direction_out, station_id
    FROM entries WHERE site_name IS NOT NULL AND station_id IS NOT NULL
),
site_mapping AS (
    SELECT site_name, direction_out, count(station_id) AS n_ids,
        '[' || coalesce(string_agg(station_id::VARCHAR, ', ' ORDER BY station_id), '') || ']' AS station_ids,
        site_name || repeat(' ', 35 - length(site_name)) || ' | '
            || direction_out || repeat(' ', 20 - length(direction_out)) || ' → ' || station_ids AS line
    FROM (SELECT DISTINCT site_name, direction_out, station_id FROM entries WHERE site_name IS NOT NULL)
    GROUP BY site_name, direction_out
),
selected_ids AS (
    SELECT DISTINCT station_id FROM site_counters JOIN station_requests USING (site_name, direction_out)
),
site_days AS (
    SELECT site_name, direction_out, reading_date, count(*) AS n_counters, sum(day_total) AS bikes,
        min(station_id) AS first_station_id
    FROM day_totals JOIN site_counters USING (station_id) GROUP BY ALL
),
latest_entries AS (
    SELECT * FROM entries WHERE station_id IS NOT NULL
    QUALIFY objectid = max(objectid) OVER (PARTITION BY station_id)
),
places AS (
    SELECT station_id, status,
        try_cast(regexp_extract(geometry, '\((\S+) ', 1) AS DOUBLE) AS x,
        try_cast(regexp_extract(geometry, ' (\S+)\)', 1) AS DOUBLE) AS y
    FROM latest_entries WHERE regexp_full_match(geometry, 'POINT \(-?\d+(\.\d+)? -?\d+(\.\d+)?\)')
),
distances AS (
    SELECT a.station_id, b.station_id AS neighbour_id, b.status AS neighbour_status,
        sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance_m
    FROM places a JOIN places b ON a.station_id <> b.station_id
),
-- CSV files --------------------------------------------------------------------------------------
csv_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY kind, file_id) AS is_header,
        [CASE WHEN field LIKE '"%",' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
            FOR field IN regexp_extract_all(line || ',', '"(?:[^"]|"")*",|[^,]*,')] AS fields
    FROM (
        SELECT kind, file_id, generate_subscripts(lines, 1) AS line_no, regexp_replace(unnest(lines), '\r$', '') AS line
        FROM (
            SELECT kind, file_id, string_split(regexp_replace(body, '^\x{FEFF}', ''), chr(10)) AS lines
            FROM (
                SELECT 'counts' AS kind, response_id AS file_id, body FROM feed_responses WHERE http_status < 400
                UNION ALL SELECT 'register', export_id, body FROM register_exports)))
    WHERE line <> ''
),
csv_records AS (
    SELECT kind, file_id, record.line_no, record.line, head.fields AS titles,
        [CASE WHEN field NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN field END
            FOR field IN record.fields] AS cells
    FROM csv_lines record JOIN csv_lines head USING (kind, file_id)
    WHERE head.is_header AND NOT record.is_header
),
count_headers AS (
    SELECT file_id AS response_id,
        nullif(array_to_string([title
            FOR title IN ['FK_STANDORT', 'DATUM', 'VELO_IN', 'VELO_OUT', 'FUSS_IN', 'FUSS_OUT']
            IF NOT list_contains(fields, title)], ','), '') AS missing_columns
    FROM csv_lines WHERE kind = 'counts' AND is_header
),
count_records AS (
    SELECT response_id, line_no, line, time_text,
        try_cast(id_text AS BIGINT) AS station_id,
        CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d)?') AND time_text NOT LIKE '0000%'
            THEN try_strptime(replace(time_text, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS ts,
        try_cast(counts[1] AS FLOAT) AS bike_in, try_cast(counts[2] AS FLOAT) AS bike_out,
        try_cast(counts[3] AS FLOAT) AS foot_in, try_cast(counts[4] AS FLOAT) AS foot_out,
        coalesce(bike_in::DOUBLE, 0) + coalesce(bike_out::DOUBLE, 0) AS total,
        CASE WHEN missing_columns IS NOT NULL THEN 'missing_column'
            WHEN NOT regexp_full_match(coalesce(id_text, ''), '-?\d{1,18}') THEN 'bad_id'
            WHEN time_text IS NOT NULL AND ts IS NULL THEN 'bad_time'
            WHEN len([cell FOR cell IN counts IF NOT regexp_full_match(cell, '-?\d+(\.\d+)?')]) > 0 THEN 'bad_count'
        END AS reason
    FROM (
        SELECT file_id AS response_id, line_no, line,
            cells[list_position(titles, 'FK_STANDORT')] AS id_text,
            cells[list_position(titles, 'DATUM')] AS time_text,
            [cells[list_position(titles, title)] FOR title IN ['VELO_IN', 'VELO_OUT', 'FUSS_IN', 'FUSS_OUT']] AS counts
        FROM csv_records WHERE kind = 'counts')
    JOIN count_headers USING (response_id)
),
valid_responses AS (
    SELECT response_id, url FROM count_headers JOIN feed_responses USING (response_id)
    WHERE missing_columns IS NULL
        AND response_id NOT IN (SELECT response_id FROM count_records WHERE reason IS NOT NULL)
),
export_cells AS (
    SELECT file_id AS export_id, line_no, title, cells[list_position(titles, title)] AS cell,
        CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN trim(cell) END AS number,
        CASE WHEN try_cast(number AS DECIMAL(38, 18)) % 1 = 0
            THEN try_cast(number::DECIMAL(38, 18) AS BIGINT) END AS whole
    FROM csv_records, unnest(list_distinct(titles)) AS names(title)
    WHERE kind = 'register' AND list_has_all(titles, ['id1', 'bezeichnung', 'richtung_out'])
),
export_records AS (
    SELECT export_id, line_no, whole['objectid'] AS objectid, whole['id1'] AS station_id,
        cell['fk_zaehler'] AS fk_zaehler, cell['abkuerzung'] AS abkuerzung,
        trim(cell['bezeichnung'], characters) AS site_name, whole['von'] AS von, whole['bis'] AS bis,
        cell['richtung_in'] AS richtung_in, coalesce(trim(cell['richtung_out'], characters), 'nan') AS direction_out,
        CASE WHEN isfinite(number['korrekturfaktor']) THEN number['korrekturfaktor'] END AS korrekturfaktor,
        cell['status'] AS status, try_cast(whole['has_geschwindigkeit'] AS INT) AS has_geschwindigkeit,
        try_cast(whole['velo'] AS INT) AS velo, try_cast(whole['fuss'] AS INT) AS fuss, cell['geometry'] AS geometry
    FROM white_space, (
        SELECT export_id, line_no, map(list(title), list(cell)) AS cell, map(list(title), list(whole)) AS whole,
            map(list(title), list(try_cast(number AS DOUBLE))) AS number
        FROM export_cells GROUP BY ALL)
),
-- Sources ----------------------------------------------------------------------------------------
tier_entries AS (
    SELECT * FROM source_manifest WHERE tier IN ('static', 'dynamic')
),
active_sources AS (
    SELECT * FROM tier_entries QUALIFY tier = min(tier) OVER (PARTITION BY source_name)
),
source_records AS (
    SELECT source_name, count_records.*
    FROM active_sources JOIN valid_responses USING (url) JOIN count_records USING (response_id)
    WHERE response_id IN (SELECT max(response_id) FROM feed_responses WHERE http_status < 400 GROUP BY url)
),
answer_ranges AS (
    SELECT url, min(response_id) AS first_id, max(response_id) AS last_id FROM feed_responses GROUP BY url
),
refresh_turns AS (
    SELECT source_name, first_id AS response_id, CASE tier WHEN 'static' THEN 1 ELSE 2 END AS turn
    FROM tier_entries JOIN answer_ranges USING (url)
    UNION ALL
    SELECT source_name, last_id, 3 FROM tier_entries JOIN answer_ranges USING (url) WHERE tier = 'dynamic'
),
refreshed_sources AS (
    SELECT source_name, arg_max(response_id, turn) AS response_id
    FROM refresh_turns JOIN valid_responses USING (response_id) GROUP BY ALL
)
