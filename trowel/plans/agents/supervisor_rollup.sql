-- uses: placed_contracts
WITH RECURSIVE staff AS (
    SELECT id, (SELECT boss.id FROM people AS boss
        WHERE boss.id = own.employee_s_supervisor_c AND boss.id <> own.id) AS boss,
        (
            SELECT count(*) FROM placed_contracts
            WHERE cso_id = own.id AND is_master AND is_job AND signed BETWEEN DATE '2026-01-01' AND DATE '2026-09-17'
        ) AS jobs
    FROM people AS own
),
reaches (person, jobs, above) AS (
    SELECT id, jobs, id FROM staff
    UNION
    SELECT person, reaches.jobs, boss FROM reaches JOIN staff ON id = above WHERE boss IS NOT NULL
),
upward AS (
    SELECT person AS id, max(above) FILTER (boss IS NULL) AS top_id, count(*) - 1 AS steps
    FROM reaches JOIN staff ON staff.id = above
    GROUP BY person
),
downward AS (SELECT above AS id, count(*) - 1 AS team_size, sum(jobs)::BIGINT AS team_jobs FROM reaches GROUP BY above)
SELECT id AS person_id, top_id, if(top_id IS NULL, NULL, steps) AS depth, team_size, jobs AS own_jobs, team_jobs
FROM staff NATURAL JOIN upward NATURAL JOIN downward
