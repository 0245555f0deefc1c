WITH daily AS (
  SELECT route_id, event_date, avg(avg_delay_seconds) AS value FROM route_delay_daily
  WHERE avg_delay_seconds IS NOT NULL GROUP BY 1, 2
), splits AS (
  SELECT s.route_id, s.event_date AS shift_date,
    avg(d.value) FILTER (d.event_date < s.event_date) AS before_avg, avg(d.value) FILTER (d.event_date >= s.event_date) AS after_avg,
    count(*) FILTER (d.event_date < s.event_date) AS n_before, count(*) FILTER (d.event_date >= s.event_date) AS n_after,
    var_pop(d.value) FILTER (d.event_date < s.event_date) * n_before
      + var_pop(d.value) FILTER (d.event_date >= s.event_date) * n_after AS rest,
    var_pop(d.value) * count(*) AS variation, max(d.value) > min(d.value) AS varies
  FROM daily s JOIN daily d USING (route_id) GROUP BY 1, 2
)
SELECT route_id, shift_date, before_avg, after_avg, after_avg - before_avg AS change_seconds, 1 - rest / variation AS explained
FROM splits WHERE n_before >= 7 AND n_after >= 7 AND varies
QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY round(rest / variation, 9), shift_date) = 1
