-- uses: budget_figures countries
SELECT country, branch, month, builds.figure::DOUBLE AS build_target, area.figure::DOUBLE AS sqme_target,
    builds.figure::DOUBLE / 4 AS min_productive_masons, 4::DOUBLE AS min_build_productivity,
    establishment::DOUBLE AS min_csos
FROM budget_figures AS builds
LEFT JOIN (FROM budget_figures WHERE metric = 'sqme') AS area USING (country, branch, month)
JOIN countries USING (country)
WHERE builds.metric = 'builds' AND year(month) = 2026 AND country <> 'Rwanda' AND branch IS NOT NULL
