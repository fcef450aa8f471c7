-- uses: report_rows
WITH totals AS (
    SELECT location_id, population_density,
           sum((emission_levels * traffic_volume)::DECIMAL(38, 6)) AS emissions
    FROM report_rows
    WHERE emission_levels > 0 AND traffic_volume > 0
    GROUP BY ALL
)
SELECT location_id, population_density, emissions::DOUBLE AS total_emissions,
       row_number() OVER ranking AS rank_no,
       emissions / nullif(sum(emissions) OVER (), 0) AS emission_share,
       sum(emissions) OVER ranking / nullif(sum(emissions) OVER (), 0) AS running_share
FROM totals
WINDOW ranking AS (ORDER BY emissions DESC, location_id)
