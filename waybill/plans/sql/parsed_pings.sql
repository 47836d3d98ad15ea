-- Every landed ping, with its time read strictly. NaN is tested for by name, because DuckDB may
-- skip a range check on the strength of Parquet statistics, which leave NaN out.
SELECT *,
       CASE WHEN regexp_full_match(ts, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d(\d\d)?)')
            THEN try_cast(ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_time,
       coalesce(isfinite(lat + lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, false)
           AS on_globe
FROM gps_landed
