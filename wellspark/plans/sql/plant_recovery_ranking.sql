SELECT
    plant_id,
    sum(gas)::DOUBLE AS gas_e3m3,
    sum(ngl)::DOUBLE AS ngl_m3,
    round((ngl_m3 / gas_e3m3)::DECIMAL(38, 12), 4)::DOUBLE AS ngl_yield,
    if(ngl_m3 > 0, sum(spec) / ngl_m3, NULL) AS spec_share,
    sum(residue) / gas_e3m3 AS shrinkage,
    rank() OVER (ORDER BY ngl_yield DESC) AS standing,
    4 * (rank() OVER (ORDER BY ngl_yield) - 1) < count(*) OVER () AS under_performer
FROM zero_filled_reports
JOIN gas_route_to_plant USING (facility_id)
WHERE gas > 0 AND plant_id IS NOT NULL
GROUP BY plant_id
