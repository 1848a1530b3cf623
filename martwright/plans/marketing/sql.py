"""Reference DuckDB SQL that the tests use to validate the marketing Spark queries."""

_CLIENTS = """
judged AS (
    SELECT line_id, client_id, client_firstname, client_lastname, client_email, client_phone,
           client_city,
           CASE WHEN client_id IS NULL THEN 'null_key'
                WHEN row_number() OVER (PARTITION BY client_id ORDER BY line_id) > 1
                    THEN 'duplicate_key'
                WHEN greatest(length(client_firstname), length(client_lastname),
                              length(client_email), length(client_city)) > 100 THEN 'too_long'
                ELSE 'loaded' END AS status
    FROM crm_feed WHERE file_kind = 'clients'
),
loaded AS (SELECT * EXCLUDE (line_id, status) FROM judged WHERE status = 'loaded'),
staged AS (
    SELECT client_id, count(*) AS variants, if(variants = 1, max(age), NULL) AS age
    FROM (SELECT DISTINCT client_id, age FROM crm_feed WHERE file_kind = 'ages')
    GROUP BY client_id
),
aged AS (FROM loaded LEFT JOIN staged USING (client_id))"""

CLIENT_MILESTONES = """
SELECT client_id,
       min(hitdatetime::DATE) FILTER (action_type = 'visit') AS fst_visit_dt,
       min(hitdatetime::DATE) FILTER (action_type = 'registration') AS registration_dt,
       sign(count(*) FILTER (action_type = 'registration'))::INTEGER AS is_registration
FROM user_activity_log WHERE client_id IS NOT NULL GROUP BY client_id
"""

_MART = f"""
{_CLIENTS},
bands(category, youngest, oldest) AS (
    VALUES ('18–25', 18, 25), ('26–30', 26, 30), ('31–40', 31, 40), ('41–55', 41, 55),
           ('55+', 56, 2147483647)
),
mart AS (
    SELECT line_id, client_id, utm_campaign, fst_visit_dt, registration_dt, is_registration,
           (SELECT sum(amount) FROM payment WHERE customer_id = crm_feed.client_id)::DECIMAL(22,2)
               AS total_payment_amount,
           category
    FROM crm_feed JOIN aged USING (client_id)
    LEFT JOIN ({CLIENT_MILESTONES}) USING (client_id)
    LEFT JOIN bands ON aged.age BETWEEN youngest AND oldest
    WHERE file_kind = 'attributes'
)"""

SOURCE_SYSTEM_REGISTER = """
SELECT source_id, source_code, source_name, count(line_id) AS line_count,
       count(DISTINCT client_id) AS client_count
FROM (VALUES (1, '001', 'clients'), (2, '002', 'ages'), (3, '003', 'attributes'))
     sources(source_id, source_code, source_name)
LEFT JOIN crm_feed ON file_kind = source_name
GROUP BY ALL
"""

CLIENT_CSV_LOAD = f"WITH {_CLIENTS} FROM judged"

CLIENT_AGE_BACKFILL = f"""
WITH {_CLIENTS}
SELECT * EXCLUDE (variants),
       CASE WHEN variants IS NULL THEN 'unmatched' WHEN variants > 1 THEN 'conflict'
            ELSE 'updated' END AS outcome
FROM aged
"""

CLIENT_AGE_RECONCILE = f"""
WITH {_CLIENTS}
SELECT line_id, line.client_id, line.age AS staged_age, aged.age AS stored_age,
       if(aged.client_id IS NULL, 'no_client', 'age_differs') AS problem
FROM crm_feed line LEFT JOIN aged ON aged.client_id = line.client_id
WHERE file_kind = 'ages' AND (aged.client_id IS NULL OR line.age IS DISTINCT FROM aged.age)
"""

CLIENT_CONTACT_UPDATE = f"""
WITH {_CLIENTS},
fixes AS (
    FROM judged WHERE status = 'duplicate_key'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY client_id)
        AND coalesce(length(client_city), 0) <= 100
)
SELECT c.client_id, c.client_firstname, c.client_lastname, c.client_email,
       if(f.line_id IS NULL, c.client_phone, f.client_phone) AS client_phone,
       if(f.line_id IS NULL, c.client_city, f.client_city) AS client_city,
       f.line_id IS NOT NULL AS updated
FROM loaded c LEFT JOIN fixes f USING (client_id)
"""

CLIENT_ACTIVITY_MART = f"WITH {_MART} FROM mart"

SPEND_BY_AGE_BAND = f"""
WITH {_MART}
SELECT category, sum(total_payment_amount)::DECIMAL(32,2) AS total_paid,
       row_number() OVER (ORDER BY total_paid DESC NULLS FIRST, youngest NULLS LAST) AS place
FROM mart LEFT JOIN bands USING (category) GROUP BY category, youngest
"""

CAMPAIGN_FUNNEL = """
WITH members AS (
    SELECT utm_campaign,
           client_id IN (SELECT client_id FROM user_activity_log WHERE action_type = 'visit')
               AS visited,
           client_id IN (SELECT client_id FROM user_activity_log WHERE action_type = 'registration')
               AS registered,
           client_id IN (SELECT customer_id FROM payment WHERE amount > 0) AS paying,
           (SELECT sum(amount) FROM payment WHERE customer_id = client_id) AS paid
    FROM (SELECT DISTINCT utm_campaign, client_id FROM crm_feed
          WHERE file_kind = 'attributes' AND client_id IS NOT NULL)
)
SELECT utm_campaign, count(*) AS client_count, count(*) FILTER (visited) AS visited_count,
       count(*) FILTER (registered) AS registered_count, count(*) FILTER (paying) AS paying_count,
       sum(paid)::DECIMAL(32,2) AS revenue
FROM members GROUP BY utm_campaign
"""

CLIENT_SESSIONS = """
WITH instants AS (
    SELECT client_id, hitdatetime, count(*) AS hits,
           bool_or(action_type IS NOT DISTINCT FROM 'registration') AS registered,
           lag(hitdatetime) OVER (PARTITION BY client_id ORDER BY hitdatetime) AS previous
    FROM (SELECT DISTINCT client_id, action_type, hitdatetime FROM user_activity_log)
    WHERE client_id IS NOT NULL AND hitdatetime IS NOT NULL
    GROUP BY client_id, hitdatetime
),
numbered AS (
    SELECT *, count(*) FILTER (previous IS NULL OR hitdatetime > previous + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY client_id ORDER BY hitdatetime) AS session_no
    FROM instants
)
SELECT client_id, session_no, min(hitdatetime) AS session_start, max(hitdatetime) AS session_end,
       sum(hits)::BIGINT AS hit_count, bool_or(registered) AS registered
FROM numbered GROUP BY ALL
"""

CLIENT_COHORT_RETENTION = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT client_id, date_trunc('week', min(hitdatetime))::DATE AS cohort_week
          FROM user_activity_log WHERE action_type = 'registration' AND client_id IS NOT NULL
          GROUP BY client_id)
),
happenings AS (
    SELECT client_id, hitdatetime::DATE AS day, true AS is_hit, NULL AS amount
    FROM user_activity_log
    UNION ALL SELECT customer_id, payment_date::DATE, false, amount FROM payment
)
SELECT cohort_week, ((day - cohort_week) // 7)::INTEGER AS week_no, cohort_size,
       count(DISTINCT client_id) FILTER (is_hit) AS active_clients,
       count(DISTINCT client_id) FILTER (amount > 0) AS paying_clients,
       sum(amount)::DECIMAL(32,2) AS revenue
FROM happenings JOIN members USING (client_id) WHERE day >= cohort_week GROUP BY ALL
"""
