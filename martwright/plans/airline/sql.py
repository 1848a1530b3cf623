"""Reference DuckDB SQL that the tests use to validate the airline Spark queries."""

_SEATS = """
seats AS (
    SELECT aircraft_code, count(*) AS total_places
    FROM (SELECT aircraft_code, unnest(seats) AS seat FROM aircrafts)
    WHERE seat IS NOT NULL GROUP BY aircraft_code
)"""

# Compute distance from the angle between unit vectors, independent of the formula under test.
_MEASURED_FLIGHTS = """
points AS (
    SELECT airport_code, airport_name,
           CASE WHEN isfinite(latitude) AND isfinite(longitude) THEN [
               cos(radians(latitude)) * cos(radians(longitude)),
               cos(radians(latitude)) * sin(radians(longitude)),
               sin(radians(latitude))] END AS v
    FROM airports
),
measured AS (
    SELECT f.*, a.airport_name AS airport_dep, b.airport_name AS airport_arr,
           2 * 6371 * atan2(list_distance(a.v, b.v), list_distance(a.v, [-x FOR x IN b.v])) AS km
    FROM flights f
    JOIN points a ON a.airport_code = f.departure_airport
    JOIN points b ON b.airport_code = f.arrival_airport
)"""

_CITY_LINKS = """
cities AS (SELECT DISTINCT city FROM airports),
city_links AS (
    SELECT DISTINCT origin.city AS from_city, destination.city AS to_city
    FROM flights
    JOIN airports origin ON origin.airport_code = departure_airport
    JOIN airports destination ON destination.airport_code = arrival_airport
)"""

_DELAY_MICROSECONDS = "(epoch_us(actual_departure) - epoch_us(scheduled_departure))"

_OCCUPANCY_OF_LOADS = """
SELECT flight_id, aircraft_code, total_places, bought_places,
       total_places - bought_places AS free_places,
       free_places * 100 // total_places AS free_percent,
       departure_airport, actual_departure,
       (SELECT sum(earlier.bought_places) FROM loads earlier
        WHERE earlier.departure_airport = loads.departure_airport
          AND earlier.actual_departure
              BETWEEN date_trunc('day', loads.actual_departure) AND loads.actual_departure
       )::BIGINT AS passengers_so_far
FROM loads LEFT JOIN seats USING (aircraft_code)
"""

MULTI_AIRPORT_CITIES = """
SELECT city, count(*) AS airport_count FROM airports GROUP BY city HAVING airport_count >= 2
"""

LONGEST_RANGE_AIRPORTS = """
SELECT DISTINCT departure_airport FROM flights
WHERE aircraft_code = (
    SELECT min(aircraft_code) FROM aircrafts WHERE range_km = (SELECT max(range_km) FROM aircrafts))
"""

AIRCRAFT_FLIGHT_SHARE = """
WITH counts AS (
    SELECT aircraft_code, count(*) AS flight_count, sum(count(*)) OVER () AS total
    FROM flights GROUP BY aircraft_code
)
SELECT aircraft_code, model, flight_count,
       (((flight_count * 20000 + total) // (2 * total))::BIGINT * 0.01)::DECIMAL(5,2)
           AS share_percent
FROM counts JOIN aircrafts USING (aircraft_code)
"""

TOP_DEPARTURE_DELAYS = f"""
SELECT flight_id, flight_no, {_DELAY_MICROSECONDS} // 1000000 AS delay_seconds,
       row_number() OVER (ORDER BY {_DELAY_MICROSECONDS} DESC, flight_id) AS place
FROM flights WHERE actual_departure IS NOT NULL QUALIFY place <= 10
"""

BOOKINGS_WITHOUT_BOARDING = """
SELECT count(*) AS unboarded_tickets, count(DISTINCT book_ref) AS unboarded_bookings
FROM (SELECT DISTINCT book_ref, ticket_no FROM ticket_flights)
WHERE ticket_no NOT IN (SELECT ticket_no FROM boarding_passes WHERE boarding_no IS NOT NULL)
"""

FLIGHT_OCCUPANCY = f"""
WITH {_SEATS},
loads AS (
    SELECT *, (SELECT count(seat_no)
               FROM boarding_passes p SEMI JOIN ticket_flights USING (ticket_no, flight_id)
               WHERE p.flight_id = flights.flight_id) AS bought_places
    FROM flights WHERE actual_departure IS NOT NULL
)
{_OCCUPANCY_OF_LOADS}
"""

FLIGHT_OCCUPANCY_BOARDED = f"""
WITH {_SEATS},
loads AS (
    SELECT *, (SELECT count(seat_no) FROM boarding_passes p
               WHERE p.flight_id = flights.flight_id) AS bought_places
    FROM flights
    WHERE actual_departure IS NOT NULL AND flight_id IN (SELECT flight_id FROM boarding_passes)
)
{_OCCUPANCY_OF_LOADS}
"""

FLIGHT_BOARDINGS = f"""
WITH {_SEATS}
SELECT flight_id, count(DISTINCT ticket_no) AS passengers, total_places,
       total_places - passengers AS free_places
FROM boarding_passes JOIN flights USING (flight_id) LEFT JOIN seats USING (aircraft_code)
WHERE seat_no IS NOT NULL GROUP BY flight_id, total_places
"""

ROUTE_LOAD_FACTOR = f"""
WITH {_SEATS},
flown AS (
    SELECT *,
           (SELECT count(DISTINCT ticket_no) FROM boarding_passes p
            WHERE p.flight_id = f.flight_id AND seat_no IS NOT NULL) AS aboard,
           (SELECT sum(amount) FROM ticket_flights t WHERE t.flight_id = f.flight_id) AS fares
    FROM flights f JOIN seats USING (aircraft_code) WHERE actual_departure IS NOT NULL
)
SELECT departure_airport, arrival_airport, count(*) AS flight_count,
       sum(total_places)::BIGINT AS seats_offered, sum(aboard)::BIGINT AS passengers,
       ((passengers * 20000 + seats_offered) // (2 * seats_offered) * 0.01)::DECIMAL(12,2)
           AS load_percent,
       sum(fares)::DECIMAL(32,2) AS revenue,
       max({_DELAY_MICROSECONDS}) // 1000000 AS max_delay_seconds
FROM flown GROUP BY departure_airport, arrival_airport
"""

FARE_INVERSIONS = """
SELECT flight_id, city,
       min(amount) FILTER (fare_conditions = 'Business') AS min_business,
       max(amount) FILTER (fare_conditions = 'Economy') AS max_economy
FROM ticket_flights JOIN flights USING (flight_id) JOIN airports ON airport_code = arrival_airport
GROUP BY flight_id, city HAVING max_economy > min_business
"""

FARE_DISTANCE_FIT = f"""
WITH {_MEASURED_FLIGHTS},
legs AS (
    SELECT fare_conditions, amount::DOUBLE AS y, round(km) AS x
    FROM ticket_flights JOIN measured USING (flight_id) WHERE amount IS NOT NULL AND km IS NOT NULL
)
SELECT fare_conditions, count(*) AS leg_count,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS base_fare,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS fare_per_km
FROM legs GROUP BY fare_conditions
"""

FARE_UPDATE_WHERE = """
SELECT * REPLACE (
    CASE WHEN fare_conditions = 'Economy' AND amount > 0 AND amount + 1.41 < 10000000000
         THEN amount + 1.41 ELSE amount END::DECIMAL(12,2) AS amount)
FROM ticket_flights
"""

ROUTE_RANGE_CHECK = f"""
WITH {_MEASURED_FLIGHTS}
SELECT DISTINCT aircraft_code, departure_airport, arrival_airport, airport_dep, airport_arr,
       if(km < 0.001, 0, km) AS distance_km, range_km,
       if(range_km > distance_km, 'ok', 'suspicious') AS verdict
FROM measured JOIN aircrafts USING (aircraft_code)
"""

UNCONNECTED_CITY_PAIRS = f"""
WITH {_CITY_LINKS}
SELECT high.city AS city_1, low.city AS city_2,
       EXISTS (FROM city_links WHERE from_city = low.city AND to_city = high.city)
           AS served_in_reverse
FROM cities high JOIN cities low ON low.city < high.city
WHERE NOT EXISTS (FROM city_links WHERE from_city = high.city AND to_city = low.city)
"""

CITY_FEWEST_FLIGHTS = f"""
WITH RECURSIVE {_CITY_LINKS},
walks AS (
    SELECT from_city, to_city, 1 AS hops FROM city_links
    UNION
    SELECT w.from_city, l.to_city, hops + 1
    FROM walks w JOIN city_links l ON l.from_city = w.to_city
    WHERE hops < (SELECT count(*) FROM cities)
)
SELECT a.city AS from_city, b.city AS to_city, min(hops) AS flights_needed
FROM cities a JOIN cities b ON a.city <> b.city
LEFT JOIN walks w ON w.from_city = a.city AND w.to_city = b.city
GROUP BY a.city, b.city
"""

AIRPORT_SHORTEST_DISTANCES = f"""
WITH RECURSIVE {_MEASURED_FLIGHTS},
links AS (
    SELECT DISTINCT departure_airport, arrival_airport, round(km)::BIGINT AS km
    FROM measured WHERE km IS NOT NULL
),
best(from_airport, to_airport, shortest_km) USING KEY (from_airport, to_airport) AS (
    FROM links
    UNION ALL
    SELECT b.from_airport, l.arrival_airport, min(b.shortest_km + l.km)
    FROM best b JOIN links l ON l.departure_airport = b.to_airport
    LEFT JOIN recurring.best known
           ON known.from_airport = b.from_airport AND known.to_airport = l.arrival_airport
    WHERE known.shortest_km IS NULL OR b.shortest_km + l.km < known.shortest_km
    GROUP BY b.from_airport, l.arrival_airport
)
FROM best WHERE from_airport <> to_airport
"""
