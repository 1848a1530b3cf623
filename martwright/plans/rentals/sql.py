"""Reference DuckDB SQL that the tests use to verify the Spark rental queries."""

_CUSTOMERS = """
customers AS (
    SELECT client_id AS customer_id, client_firstname, client_lastname, client_country
    FROM crm_feed WHERE file_kind = 'clients' AND client_id IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY client_id)
)"""

_FEATURED_RENTALS = """
rental WHERE film_id IN (
    SELECT film_id FROM film WHERE list_contains(special_features, 'Behind the Scenes'))"""

FILMS_WITH_FEATURE = r"""
SELECT film_id,
       CASE WHEN title IS NOT NULL THEN coalesce(array_to_string([
           if(n > 1 AND regexp_matches(title[n - 1], '[\p{L}\p{N}]'),
              lower(title[n]), upper(title[n]))
           FOR n IN range(1, length(title) + 1)], ''), '') END AS title,
       special_features
FROM film WHERE list_contains(special_features, 'Behind the Scenes')
"""

FILM_FEATURE_TESTS = """
WITH found AS (
    SELECT film_id, special_features IS NOT NULL AS listed,
           list_position(special_features, 'Behind the Scenes')::BIGINT AS first_index,
           list_position(special_features, 'Outtakes') AS second_index
    FROM film
)
SELECT film_id,
       if(listed, first_index IS NOT NULL AND second_index IS NOT NULL, NULL) AS has_all,
       if(listed, first_index IS NOT NULL OR second_index IS NOT NULL, NULL) AS has_any,
       first_index
FROM found
"""

FEATURE_POPULARITY = """
SELECT feature, count(DISTINCT film_id) AS film_count, count(DISTINCT rental_id) AS rental_count,
       ((rental_count * 200 + film_count) // (2 * film_count) * 0.01)::DECIMAL(18,2)
           AS rentals_per_film
FROM (SELECT film_id, unnest(special_features) AS feature FROM film)
LEFT JOIN rental USING (film_id)
WHERE feature IS NOT NULL GROUP BY feature
"""

FEATURE_RENTALS_PER_CUSTOMER = f"""
SELECT customer_id, count(*) AS film_count FROM {_FEATURED_RENTALS} GROUP BY customer_id
"""

FEATURE_RENTALS_VIEW_REFRESH = f"""
SELECT customer_id, nullif(count(*) FILTER (rental_date < '2005-08-01'), 0) AS stale_count,
       count(*) AS film_count
FROM {_FEATURED_RENTALS} GROUP BY customer_id
"""

FEATURE_RENTALS_BY_NAME = f"""
WITH {_CUSTOMERS}
SELECT DISTINCT client_firstname || ' ' || client_lastname AS customer_name,
       count(rental_id) AS rental_count
FROM (SELECT film_id, unnest(special_features) AS feature FROM film)
LEFT JOIN rental USING (film_id)
LEFT JOIN customers ON customers.customer_id = rental.customer_id
WHERE contains(feature, 'Behind the Scenes')
GROUP BY customers.customer_id, customer_name
"""

FILM_CATALOG_LIFECYCLE = """
WITH catalog AS (
    SELECT film_id, title AS film_name, film_year,
           if(film_rental_rate + 1.41 < 100, film_rental_rate + 1.41, film_rental_rate) AS rate,
           film_duration
    FROM film
    WHERE length(title) <= 255 AND film_duration > 0 AND coalesce(film_year, 1) > 0
      AND coalesce(abs(film_rental_rate), 0) < 100 AND title <> 'Return To Quilmur'
    UNION ALL
    SELECT NULL, 'Vorzan At Dusk', 1994, 4.50, 133
)
SELECT film_id, film_name, film_year, rate::DECIMAL(4,2) AS film_rental_rate, film_duration,
       ((film_duration::BIGINT + 3) // 6 * 0.1)::DECIMAL(10,1) AS duration_hours
FROM catalog
"""

PAYMENT_SEQUENCE = """
SELECT payment_id, customer_id, payment_date,
       row_number() OVER (ORDER BY payment_date, payment_id) AS overall_number,
       row_number() OVER (customer ORDER BY payment_date, payment_id) AS customer_number,
       (sum(amount) OVER (customer ORDER BY payment_date::DATE, amount NULLS LAST))::DECIMAL(22,2)
           AS running_amount,
       dense_rank() OVER (customer ORDER BY amount DESC NULLS FIRST) AS amount_rank
FROM payment WINDOW customer AS (PARTITION BY customer_id)
"""

PREVIOUS_PAYMENT = """
SELECT payment_id, customer_id, payment_date, amount,
       lag(amount, 1, 0) OVER timeline AS last_amount,
       coalesce(last_amount, 0)::DECIMAL(12,2) AS last_amount_filled
FROM payment WINDOW timeline AS (PARTITION BY customer_id ORDER BY payment_date, payment_id)
"""

NEXT_PAYMENT_DIFFERENCE = """
SELECT payment_id, customer_id, payment_date, amount,
       (lead(amount, 1, 0) OVER timeline - amount)::DECIMAL(13,2) AS difference
FROM payment WINDOW timeline AS (PARTITION BY customer_id ORDER BY payment_date, payment_id)
"""

LAST_PAYMENT_PER_CUSTOMER = """
SELECT payment_id, customer_id, payment_date, amount FROM payment
QUALIFY payment_date = max(payment_date) OVER (PARTITION BY customer_id) AND amount <> 0
"""

PAYMENT_TOTAL_ORDER = """
SELECT payment_id, amount, payment_date,
       row_number() OVER (ORDER BY amount DESC NULLS FIRST, payment_date, payment_id) AS place
FROM payment
"""

PROMOTION_WINNERS = """
SELECT payment_id, customer_id, payment_date,
       row_number() OVER (ORDER BY payment_date, payment_id) AS payment_number
FROM payment WHERE payment_date >= '2005-08-20' AND payment_date < '2005-08-21'
QUALIFY payment_number % 100 = 0
"""

DOUBLE_CHARGES = """
SELECT payment_id, customer_id, payment_date, amount, rental_id,
       min(payment_id) OVER charge AS original_payment_id, count(*) OVER charge AS charge_count
FROM payment WHERE amount > 0
WINDOW charge AS (PARTITION BY customer_id, payment_date, rental_id, amount)
QUALIFY payment_id > original_payment_id
"""

RENTAL_PAYMENT_MATCH = """
SELECT rental_id, payment_id, rental_date, amount,
       CASE WHEN payment_id IS NULL THEN 'unpaid' WHEN rental_date IS NULL THEN 'no_rental'
            ELSE 'matched' END AS status
FROM rental FULL JOIN payment USING (rental_id)
"""

PAYMENT_TABLE_WRITE = """
SELECT payment_date::DATE AS payment_day, count(*) AS payment_count, count(amount) AS amount_count,
       sum(amount)::DECIMAL(22,2) AS total_amount, min(amount) AS min_amount,
       max(amount) AS max_amount
FROM payment GROUP BY payment_day
"""

PAYMENT_DELETE_WHERE = "FROM payment WHERE amount IS DISTINCT FROM 0"

STAFF_DAILY_SALES = """
SELECT staff_id, payment_date::DATE AS payment_day, count(*) AS payment_count,
       sum(amount)::DECIMAL(22,2) AS day_amount
FROM payment GROUP BY staff_id, payment_day
"""

STAFF_CUMULATIVE_SALES = f"""
SELECT staff_id, strftime(days.payment_day, '%d.%m.%Y') AS payment_day, day_amount,
       (sum(day_amount) OVER (PARTITION BY staff_id ORDER BY days.payment_day))::DECIMAL(32,2)
           AS running_amount
FROM ({STAFF_DAILY_SALES}) days WHERE strftime(days.payment_day, '%Y-%m') = '2005-08'
"""

FIRST_SALE_PER_STAFF = f"""
WITH {_CUSTOMERS}
SELECT DISTINCT ON (staff_id) staff_id, payment_id, film_id, title, amount, payment_date,
       client_lastname AS customer_last_name, client_firstname AS customer_first_name
FROM payment JOIN customers USING (customer_id) JOIN rental USING (rental_id)
JOIN film USING (film_id)
ORDER BY staff_id, payment_date, payment_id
"""

STORE_EXTREME_DAYS = """
WITH busiest AS (
    SELECT DISTINCT ON (store_id) store_id, payment_date::DATE AS busiest_day,
           count(film_id) AS film_count
    FROM payment JOIN rental USING (rental_id)
    GROUP BY store_id, busiest_day ORDER BY store_id, film_count DESC, busiest_day
),
weakest AS (
    SELECT DISTINCT ON (store_id) staff_store_id AS store_id, payment_date::DATE AS weakest_day,
           sum(amount)::DECIMAL(22,2) AS weakest_amount
    FROM payment
    GROUP BY store_id, weakest_day ORDER BY store_id, weakest_amount NULLS LAST, weakest_day
)
FROM busiest JOIN weakest USING (store_id)
"""

COUNTRY_TOP_CUSTOMERS = f"""
WITH {_CUSTOMERS},
scores AS (
    SELECT client_country AS country, payment.customer_id,
           concat_ws(' ', client_firstname, client_lastname) AS customer_name,
           count(film_id) AS rentals, sum(amount) AS spent, max(payment_date) AS latest
    FROM payment LEFT JOIN customers USING (customer_id) LEFT JOIN rental USING (rental_id)
    GROUP BY ALL
)
SELECT country, 'most_rentals' AS criterion, customer_id, customer_name FROM scores
QUALIFY rentals = max(rentals) OVER (PARTITION BY country)
UNION ALL
SELECT country, 'most_spent', customer_id, customer_name FROM scores
QUALIFY spent = max(spent) OVER (PARTITION BY country)
UNION ALL
SELECT country, 'latest_payment', customer_id, customer_name FROM scores
QUALIFY latest = max(latest) OVER (PARTITION BY country)
"""
