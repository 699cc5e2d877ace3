-- uses: records
WITH weeks AS (
    SELECT mem_id, date_trunc('week', answered_at)::DATE AS monday,
           min(monday) OVER (PARTITION BY mem_id) AS cohort_week
    FROM records
    WHERE mem_id <> '' AND answered_at IS NOT NULL
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_later, count(DISTINCT mem_id) AS active_members,
       count(DISTINCT mem_id) / any_value(members) AS retention
FROM weeks JOIN (SELECT cohort_week, count(DISTINCT mem_id) AS members FROM weeks GROUP BY ALL) USING (cohort_week)
GROUP BY ALL
