-- uses: capacity_blocks known_units
WITH ordered AS (
    SELECT blocks.*, round(sqme_target_4w - sqme_built_4w, 8) AS sqme_gap_4w,
        if(unit IS NULL, NULL, row_number() OVER (
            PARTITION BY blocks.country, level, manager, week_end
            ORDER BY if(weeks_4w < 4, 0, -round(sqme_target_4w - sqme_built_4w, 8)) NULLS LAST, name
        )) AS focus_rank,
        list_transform(
            [sqme_built_4w / nullif(sqme_target_4w, 0), coll_4w / nullif(target_4w, 0),
                sold_4w / nullif(sales_target_4w, 0)],
            lambda share: round(ifnull(share, 9), 12)
        ) AS shares
    FROM capacity_blocks AS blocks
    LEFT JOIN known_units ON level IN ('territory', 'branch') AND known_units.country = blocks.country AND unit = name
),
listed AS (SELECT *, (weeks_4w = 4 AND focus_rank <= 4 AND sqme_gap_4w > 0) IS TRUE AS is_focus FROM ordered),
spells AS (
    SELECT *, count(*) FILTER (NOT is_focus) OVER (PARTITION BY country, level, name ORDER BY week_end) AS spell
    FROM listed
)
SELECT country, level, name, week_end, sqme_gap_4w, focus_rank, is_focus,
    count(*) FILTER (is_focus) OVER (PARTITION BY country, level, name, spell ORDER BY week_end) AS focus_weeks,
    focus_weeks = 1 AS is_new_focus,
    if(sqme_target_4w <> 0, ['built', 'collected', 'sold'][list_position(shares, list_min(shares))], NULL) AS weakest_4w
FROM spells
