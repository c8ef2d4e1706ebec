WITH monthly AS (
    SELECT
        operator_baid,
        production_month,
        (production_month || '-01')::DATE AS first_day,
        if(sum(produced) > 0, sum(produced), NULL) AS divisor,
        round((sum(flared) / divisor)::DECIMAL(38, 14), 6) AS flare,
        round((sum(vented) / divisor)::DECIMAL(38, 14), 6) AS vent
    FROM monthly_gas
    JOIN build_facilities USING (facility_id)
    WHERE operator_baid IS NOT NULL
    GROUP BY operator_baid, production_month
)
SELECT
    this.operator_baid,
    this.production_month,
    this.flare::DOUBLE AS flare_intensity,
    this.vent::DOUBLE AS vent_intensity,
    (this.flare - previous.flare)::DOUBLE AS flare_change,
    (this.vent - previous.vent)::DOUBLE AS vent_change
FROM monthly AS this
LEFT JOIN monthly AS previous
    ON previous.operator_baid = this.operator_baid
    AND previous.first_day + INTERVAL 1 MONTH = this.first_day
