-- uses: location_places unit_month_targets
SELECT *, EXISTS (FROM unit_month_targets AS goal
    WHERE goal.country = place.country AND goal.unit = place.unit) AS is_managed
FROM location_places AS place
