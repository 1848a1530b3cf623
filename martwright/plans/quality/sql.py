"""DuckDB reference queries that the tests use to verify the Spark data-quality audits."""

MISSING_REQUIRED_VALUES = """
SELECT line_id, missing_column
FROM hr_export UNPIVOT INCLUDE NULLS (content FOR missing_column IN (
    employee_name, email, home_address, position_title, department, department_address,
    work_period, salary))
WHERE content IS NULL
"""

SHARED_CLIENT_EMAILS = """
SELECT client_email, count(*) AS line_count, min(line_id) AS first_line_id,
       max(line_id) AS last_line_id
FROM crm_feed WHERE file_kind = 'clients' AND client_email IS NOT NULL
GROUP BY client_email HAVING line_count > 1
"""

BOARDING_KEY_VIOLATIONS = """
SELECT flight_id, seat_no, if(seat_no IS NULL, 'null_key', 'duplicate_key') AS violation,
       count(*) AS row_count, count(DISTINCT ticket_no) AS ticket_count
FROM boarding_passes GROUP BY flight_id, seat_no HAVING seat_no IS NULL OR row_count > 1
"""

ORPHAN_KEYS = """
WITH orphans(rule_name, missing_key) AS (
    SELECT 'flight_aircraft', aircraft_code FROM flights ANTI JOIN aircrafts USING (aircraft_code)
    UNION ALL
    SELECT 'flight_arrival', arrival_airport
    FROM flights ANTI JOIN airports ON airport_code = arrival_airport
    UNION ALL
    SELECT 'pass_leg', ticket_no || '/' || flight_id
    FROM boarding_passes ANTI JOIN ticket_flights USING (ticket_no, flight_id)
    UNION ALL
    SELECT 'rental_film', film_id::VARCHAR FROM rental ANTI JOIN film USING (film_id)
    UNION ALL
    SELECT 'payment_rental', rental_id::VARCHAR FROM payment ANTI JOIN rental USING (rental_id)
    UNION ALL
    SELECT 'hit_client', client_id::VARCHAR FROM user_activity_log
    ANTI JOIN (FROM crm_feed WHERE file_kind = 'clients') USING (client_id)
)
SELECT rule_name, missing_key, count(*) AS row_count
FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
"""

FILM_RULE_VIOLATIONS = """
SELECT film_id, 'name_required' AS rule_name FROM film WHERE title IS NULL
UNION ALL SELECT film_id, 'name_length' FROM film WHERE length(title) > 255
UNION ALL SELECT film_id, 'year_positive' FROM film WHERE film_year <= 0
UNION ALL SELECT film_id, 'rate_precision' FROM film WHERE abs(film_rental_rate) >= 100
UNION ALL SELECT film_id, 'duration_required' FROM film WHERE film_duration IS NULL
UNION ALL SELECT film_id, 'duration_positive' FROM film WHERE film_duration <= 0
"""
