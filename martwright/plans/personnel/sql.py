"""DuckDB reference queries that the tests use to verify the Spark personnel queries."""

_FIELDS = """employee_name, birth_date, email, home_address, position_title, department,
    department_address, manager_name, work_period, salary"""

_ACCEPTED = r"""
parsed AS (
    SELECT *,
           try_strptime(birth_date, '%d.%m.%Y')::DATE AS dob,
           try_strptime(work_period[:10], '%d.%m.%Y')::DATE AS start_date,
           try_strptime(work_period[14:], '%d.%m.%Y')::DATE AS end_date,
           TRY_CAST(salary AS DECIMAL(12,2)) AS pay,
           regexp_extract(COLUMNS('(.*)_name'), '(?s)^([^ ]*) (.*)$', ['first', 'last'])
               AS '\1_parts',
           regexp_extract(COLUMNS('(.*)_address'), '(?s)^([^,]*), (Studio \d+|\d+) (.*)$',
                          ['city', 'building_no', 'street']) AS '\1_parts'
    FROM filled
),
lines AS (
    FROM parsed
    WHERE email IS NOT NULL AND position_title IS NOT NULL AND department IS NOT NULL
      AND '' NOT IN (employee_parts.first, employee_parts.last, home_parts.city, home_parts.street,
                     department_parts.city, department_parts.street)
      AND (manager_name IS NULL OR '' NOT IN (manager_parts.first, manager_parts.last))
      AND (birth_date IS NULL OR year(dob) > 0 AND strftime(dob, '%d.%m.%Y') = birth_date)
      AND year(start_date) > 0 AND coalesce(end_date, start_date) >= start_date
      AND work_period = strftime(start_date, '%d.%m.%Y') || ' - '
                        || coalesce(strftime(end_date, '%d.%m.%Y'), 'now')
      AND regexp_full_match(salary, '\d{1,10}')
)"""

_EXPORT = f"""
filled AS (SELECT line_id, nullif(COLUMNS(* EXCLUDE (line_id)), '') FROM hr_export), {_ACCEPTED}"""

_ALL_EXPORTS = "(FROM hr_later_exports UNION ALL BY NAME SELECT *, 0 AS delivery_no FROM hr_export)"

_DELIVERIES = f"""
filled AS (
    SELECT line_id, delivery_no, nullif(COLUMNS(* EXCLUDE (line_id, delivery_no)), '')
    FROM {_ALL_EXPORTS}
), {_ACCEPTED}"""

_PEOPLE = f"""
{_EXPORT},
people AS (
    SELECT *, row_number() OVER (ORDER BY email NULLS LAST, employee_name) AS person_id
    FROM (
        (SELECT DISTINCT ON (email) * FROM lines ORDER BY email, start_date DESC, line_id DESC)
        UNION ALL BY NAME
        (SELECT DISTINCT manager_name AS employee_name, manager_parts AS employee_parts FROM lines
         WHERE manager_name NOT IN (SELECT employee_name FROM lines))
    )
)"""

_SALARY_STATEMENTS = """
statements AS (
    SELECT *, order_id IS NOT NULL AND emp_id IS NOT NULL AND salary IS NOT NULL
              AND effective_from IS NOT NULL AS complete,
           EXISTS (FROM hr_change_log e WHERE e.target_table = 'employee' AND e.emp_id = s.emp_id)
               AS known
    FROM hr_change_log s WHERE target_table = 'employee_salary'
)"""

_ORDERS = f"""
{_SALARY_STATEMENTS},
created AS (
    SELECT DISTINCT ON (order_id) * FROM statements
    WHERE op = 'insert' AND complete AND known ORDER BY order_id, seq
),
applied AS (
    SELECT s.seq, s.op, s.logged_at, s.salary, order_id, c.emp_id, c.effective_from
    FROM statements s JOIN created c USING (order_id)
    WHERE s.seq = c.seq OR s.op = 'update' AND s.salary IS NOT NULL AND s.seq > c.seq
),
orders AS (
    SELECT DISTINCT ON (order_id) order_id, emp_id, salary, effective_from
    FROM applied ORDER BY order_id, seq DESC
)"""

_REPLACEMENTS = f"""
{_SALARY_STATEMENTS},
replacements AS (FROM statements WHERE op IN ('insert', 'update') AND complete AND known)"""

_POSITIONS = """
positions AS (
    FROM hr_change_log WHERE target_table = 'position' AND pos_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY pos_id) AND op <> 'delete'
)"""

_PUBLISHED = rf"""
{_POSITIONS},
published AS (
    SELECT length(p.pos_title) - length(rtrim(p.pos_title, '\')) AS final_backslashes,
           if(final_backslashes % 2 = 0, p.pos_title, NULL) AS pattern, v.create_date
    FROM hr_change_log v JOIN positions p USING (pos_id)
    WHERE v.target_table = 'vacancy' AND v.create_date IS NOT NULL
)"""

_GRADES = "SELECT grade FROM hr_change_log WHERE target_table = 'grade_salary'"
_BAD_GRADE = f"(grade IS NOT NULL AND grade NOT IN ({_GRADES} AND grade IS NOT NULL))"
_POSITION_WRITES = (
    "hr_change_log WHERE target_table = 'position' AND op IN ('insert', 'update')"
)

HR_EXPORT_CSV_LOAD = "SELECT nullif(COLUMNS(* EXCLUDE (line_id)), '') FROM hr_export"

HR_EXPORT_SPLIT_FIELDS = f"""
WITH {_EXPORT}
SELECT line_id, lines.email IS NOT NULL AS accepted, employee_parts.first AS first_name,
       employee_parts.last AS last_name, dob, home_parts.city AS home_city,
       home_parts.building_no AS home_building_no, home_parts.street AS home_street,
       department_parts.city AS dep_city, department_parts.building_no AS dep_building_no,
       department_parts.street AS dep_street, manager_parts.first AS manager_first_name,
       manager_parts.last AS manager_last_name, start_date, end_date, pay AS salary
FROM hr_export LEFT JOIN lines USING (line_id)
"""

HR_EXPORT_DEPENDENCIES = f"""
WITH cells AS (FROM hr_export UNPIVOT (content FOR field IN ({_FIELDS}))),
fields AS (SELECT unnest(regexp_extract_all('{_FIELDS}', '[a-z_]+')) AS field),
conflicts AS (
    SELECT a.field AS source, b.field AS target FROM cells a JOIN cells b USING (line_id)
    GROUP BY a.field, b.field, a.content HAVING count(DISTINCT b.content) > 1
)
SELECT *, conflict_count = 0 AS holds FROM (
    SELECT a.field AS determinant, b.field AS dependent,
           (SELECT count(DISTINCT content) FROM cells WHERE field = a.field) AS value_count,
           (SELECT count(*) FROM conflicts WHERE source = a.field AND target = b.field)
               AS conflict_count
    FROM fields a JOIN fields b ON a.field <> b.field
)
"""

HR_EXPORT_NORMALIZE = f"""
WITH {_PEOPLE}
FROM (
    SELECT count(DISTINCT home_address) AS address_home,
           count(DISTINCT department_address) AS address_dep,
           count(DISTINCT lines.department) AS department,
           count(DISTINCT (position_title, lines.department, department_address)) AS "position",
           (SELECT count(*) FROM people) AS person,
           count(DISTINCT email) AS employee,
           count(DISTINCT (email, position_title, lines.department, department_address))
               AS duration,
           count(DISTINCT (email, start_date, pay)) AS employee_salary,
           (SELECT count(*) FROM hr_export) - count(*) AS rejected
    FROM lines
) UNPIVOT (row_count FOR table_name IN (COLUMNS(*)))
"""

HR_EXPORT_INCREMENTAL_NORMALIZE = f"""
WITH {_DELIVERIES},
mentions AS (
    SELECT 'address_home' AS table_name, home_address AS address, delivery_no FROM lines
    UNION ALL BY NAME
    SELECT 'address_dep' AS table_name, department_address AS address, delivery_no FROM lines
    UNION ALL BY NAME
    SELECT 'department' AS table_name, department, delivery_no FROM lines
    UNION ALL BY NAME
    SELECT 'position' AS table_name, position_title, department, department_address AS address,
           delivery_no
    FROM lines
    UNION ALL BY NAME
    SELECT 'person' AS table_name, email, delivery_no FROM lines
    UNION ALL BY NAME
    SELECT 'person' AS table_name, manager_name, delivery_no FROM lines m
    WHERE manager_name IS NOT NULL AND NOT EXISTS (
        FROM lines e WHERE e.employee_name = m.manager_name AND e.delivery_no <= m.delivery_no)
    UNION ALL BY NAME
    SELECT 'employee_salary' AS table_name, email, start_date AS effective_date, pay AS salary,
           delivery_no, max(line_id) OVER (PARTITION BY delivery_no, {_FIELDS}) AS line_id
    FROM lines
),
numbered AS (
    SELECT table_name, email, manager_name, position_title, department, address, effective_date,
           salary, min(delivery_no) AS added_in,
           row_number() OVER (PARTITION BY table_name ORDER BY min((delivery_no, line_id)), email,
                              manager_name, position_title, department, address) AS id
    FROM mentions GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
)
FROM numbered
UNION ALL BY NAME
(SELECT DISTINCT ON (email) 'employee' AS table_name, email, l.position_title, l.department,
        department_address AS address, added_in, id
 FROM lines l JOIN numbered USING (email) WHERE numbered.table_name = 'person'
 ORDER BY email, start_date DESC, delivery_no DESC, line_id DESC)
"""

HR_EXPORT_COMPARE = f"""
WITH lines AS (SELECT * EXCLUDE (line_id) FROM {_ALL_EXPORTS}),
steps AS (
    SELECT delivery_no AS own, lag(delivery_no) OVER (ORDER BY delivery_no) AS earlier
    FROM lines GROUP BY delivery_no QUALIFY earlier IS NOT NULL
),
newer AS (SELECT own, {_FIELDS} FROM lines JOIN steps ON delivery_no = own),
older AS (SELECT own, {_FIELDS} FROM lines JOIN steps ON delivery_no = earlier)
SELECT own AS delivery_no, 'added' AS change_kind, {_FIELDS} FROM (FROM newer EXCEPT FROM older)
UNION ALL
SELECT own, 'removed', {_FIELDS} FROM (FROM older EXCEPT FROM newer)
"""

BROKEN_SCHEMA_RULES = f"""
WITH {_DELIVERIES},
parts AS (
    SELECT *, unnest([home_parts, department_parts]) AS place,
           unnest([employee_parts, manager_parts]) AS person
    FROM lines
)
SELECT delivery_no, rule_name, bad_value
FROM parts, (VALUES ('city', place.city, 50), ('street', place.street, 100),
                    ('building_no', place.building_no, 10), ('first_name', person.first, 250),
                    ('last_name', person.last, 250), ('department', department, 100),
                    ('position_title', position_title, 100), ('email', email, 100))
     limits(rule_name, bad_value, most)
WHERE length(bad_value) > most
UNION
(SELECT later.delivery_no, 'history_employee', email
 FROM lines JOIN (SELECT DISTINCT delivery_no FROM lines) later
     ON lines.delivery_no < later.delivery_no
 EXCEPT SELECT delivery_no, 'history_employee', email FROM lines)
"""

HR_ADDRESS_TABLES = f"""
WITH {_EXPORT}
SELECT kind, parts.city, parts.building_no, parts.street,
       row_number() OVER (PARTITION BY kind ORDER BY address) AS address_id
FROM (SELECT 'home' AS kind, home_address AS address, home_parts AS parts FROM lines
      UNION SELECT 'dep', department_address, department_parts FROM lines)
"""

HR_PERSON_TABLE = f"""
WITH {_PEOPLE}
SELECT email, employee_parts.first AS first_name, employee_parts.last AS last_name, dob,
       home_parts.city, home_parts.building_no, home_parts.street, person_id
FROM people
"""

HR_POSITION_TABLE = f"""
WITH {_EXPORT}
SELECT DISTINCT position_title, department, department_parts.city, department_parts.building_no,
       department_parts.street,
       dense_rank() OVER (ORDER BY position_title, department, department_address) AS position_id,
       dense_rank() OVER (ORDER BY department) AS dep_id,
       dense_rank() OVER (ORDER BY department_address) AS address_id
FROM lines
"""

HR_EMPLOYEE_TABLE = f"""
WITH {_PEOPLE}
SELECT email, employee_name, position_title, department, department_address, manager_name,
       (SELECT min(email) FROM lines WHERE employee_name = people.manager_name) AS manager_email,
       person_id AS emp_id
FROM people WHERE email IS NOT NULL
"""

HR_DURATION_TABLE = f"""
WITH {_EXPORT}
SELECT email, position_title, department, department_address, min(start_date) AS hire_date,
       first(end_date ORDER BY end_date DESC NULLS FIRST) AS leave_date
FROM lines GROUP BY ALL
"""

HR_EXPORT_SALARY_HISTORY = f"""
WITH {_EXPORT}
SELECT email, start_date AS effective_date, pay AS salary_new,
       lag(pay, 1, 0) OVER career AS salary_old, (pay - salary_old)::DECIMAL(13,2) AS difference,
       lead(pay) OVER career IS NULL AS is_current
FROM lines GROUP BY email, start_date, pay
WINDOW career AS (PARTITION BY email ORDER BY start_date, min(line_id))
"""

DEPARTMENT_HEADCOUNT = f"""
WITH {_EXPORT},
months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(start_date)), max(coalesce(end_date, start_date)), INTERVAL 1 MONTH
    ))) AS month_end
    FROM lines
)
SELECT department, month_end, count(DISTINCT email) AS headcount
FROM lines JOIN months ON month_end BETWEEN start_date AND coalesce(end_date, 'infinity'::DATE)
GROUP BY ALL
"""

HR_PERIOD_BREAKS = f"""
WITH {_EXPORT},
periods AS (
    SELECT email, start_date, end_date, min(line_id) AS line_id,
           coalesce(end_date, 'infinity'::DATE) AS until
    FROM lines GROUP BY email, start_date, end_date
),
chained AS (
    SELECT *, (SELECT max(until) FROM periods e WHERE e.email = p.email
                 AND (e.start_date, e.line_id) < (p.start_date, p.line_id)) AS covered
    FROM periods p
)
SELECT email, start_date, end_date, line_id, if(covered < start_date, 'gap', 'overlap') AS problem,
       CASE WHEN problem = 'gap' THEN start_date - covered - 1
            WHEN isfinite(least(covered, until)) THEN least(covered, until) - start_date + 1
       END AS days
FROM chained WHERE covered <> start_date - 1
"""

DICTIONARY_BRIDGE_BUILD = """
WITH mentions AS (
    SELECT line_id, field, name, min(line_id) OVER (PARTITION BY field, name) AS first_line
    FROM hr_export UNPIVOT (name FOR field IN (position_title, department, manager_name))
    WHERE length(name) <= 50
),
numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY field ORDER BY first_line) AS id FROM mentions
)
SELECT DISTINCT if(a.field = 'department', 'department_manager', 'title_department') AS bridge,
       a.id AS left_id, b.id AS right_id, a.name AS left_name, b.name AS right_name
FROM numbered a JOIN numbered b USING (line_id)
WHERE a.field || ' ' || b.field IN ('position_title department', 'department manager_name')
"""

DICTIONARY_APPEND_SERIAL = """
SELECT project_name, row_number() OVER (ORDER BY load_no, seq) AS name_id, load_no
FROM (SELECT DISTINCT ON (project_name) *, if(logged_at < '2018-01-01', 1, 2) AS load_no
      FROM hr_change_log WHERE length(project_name) <= 50 ORDER BY project_name, load_no, seq)
"""

SALARY_TABLE_INGEST = f"WITH {_ORDERS} FROM orders"

SALARY_AUDIT_HISTORY = f"""
WITH {_ORDERS},
compared AS (
    SELECT *, coalesce((
        SELECT salary FROM applied earlier
        WHERE earlier.emp_id = change.emp_id AND earlier.seq < change.seq
          AND (change.op = 'insert' OR earlier.order_id = change.order_id)
        ORDER BY effective_from DESC, order_id DESC, seq DESC LIMIT 1), 0) AS salary_old
    FROM applied change
)
SELECT seq, emp_id, salary_old::DECIMAL(12,2) AS salary_old, salary AS salary_new,
       (salary - salary_old)::DECIMAL(13,2) AS difference, logged_at AS last_update
FROM compared
"""

SALARY_CHANGE_REJECTS = f"""
WITH {_ORDERS}
SELECT seq, op, order_id, emp_id,
       CASE op
           WHEN 'insert' THEN if(complete, if(known, 'duplicate_order', 'unknown_employee'),
                                 'missing_value')
           WHEN 'update' THEN if(order_id IS NULL OR salary IS NULL, 'missing_value',
                                 'unknown_order')
           ELSE 'unsupported_op' END AS reason
FROM statements WHERE seq NOT IN (SELECT seq FROM applied)
"""

SALARY_SCD4_CURRENT = f"""
WITH {_REPLACEMENTS}
SELECT DISTINCT ON (emp_id) emp_id, order_id, salary, effective_from, seq AS last_seq
FROM replacements ORDER BY emp_id, seq DESC
"""

SALARY_FLOOR_RAISE = f"""
SELECT emp_id, salary AS salary_old, 40000::DECIMAL(12,2) AS salary_new,
       (40000 - salary)::DECIMAL(13,2) AS difference, TIMESTAMP '2025-01-15 09:30:00' AS last_update
FROM ({SALARY_SCD4_CURRENT}) WHERE salary < 40000
"""

SALARY_SCD4_HISTORY = f"""
WITH {_REPLACEMENTS}
SELECT seq, emp_id, lag(salary, 1, 0) OVER (PARTITION BY emp_id ORDER BY seq) AS salary_old,
       salary AS salary_new, (salary - salary_old)::DECIMAL(13,2) AS difference,
       logged_at AS last_update
FROM replacements
"""

SALARY_SCD4_FLAGGED_HISTORY = f"""
SELECT *, seq = max(seq) OVER (PARTITION BY emp_id) AS is_current FROM ({SALARY_SCD4_HISTORY})
"""

CURRENT_SALARY = f"""
WITH {_ORDERS}
SELECT emp_id, order_id, salary, effective_from, lead(salary) OVER newest AS previous_salary
FROM orders WINDOW newest AS (PARTITION BY emp_id ORDER BY effective_from DESC, order_id DESC)
QUALIFY row_number() OVER newest = 1
"""

SALARY_NEWEST_OTHER_ORDER = f"""
WITH {_ORDERS}
SELECT DISTINCT ON (own.order_id) own.order_id, own.emp_id, own.salary,
       other.order_id AS other_order_id, other.salary AS other_salary
FROM orders own
LEFT JOIN orders other ON other.emp_id = own.emp_id AND other.order_id <> own.order_id
ORDER BY own.order_id, other.effective_from DESC, other.order_id DESC
"""

PAYROLL_AT_MONTH_ENDS = f"""
WITH {_ORDERS},
months AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(effective_from)), max(effective_from), INTERVAL 1 MONTH
    ))) AS month_end
    FROM orders
)
SELECT month_end, count(*) AS employee_count, sum(salary)::DECIMAL(32,2) AS payroll
FROM (SELECT DISTINCT ON (month_end, emp_id) *
      FROM months JOIN orders ON effective_from <= month_end
      ORDER BY month_end, emp_id, effective_from DESC, order_id DESC)
GROUP BY month_end
"""

POSITION_GRADE_GUARD = f"""
SELECT seq, pos_id, grade, if({_BAD_GRADE}, 'rejected', 'accepted') AS verdict
FROM {_POSITION_WRITES}
"""

GRADE_NOT_IN_LOOKUP = f"""
SELECT seq, grade, grade NOT IN ({_GRADES}) AS absent_raw,
       grade NOT IN ({_GRADES} AND grade IS NOT NULL) AS absent_clean
FROM {_POSITION_WRITES}
"""

POSITION_TABLE_MERGE = f"""
SELECT pos_id, pos_title, grade, manager_pos_id, seq AS last_seq FROM hr_change_log
WHERE target_table = 'position' AND pos_id IS NOT NULL
  AND (op = 'delete' OR op IN ('insert', 'update') AND NOT {_BAD_GRADE})
QUALIFY seq = max(seq) OVER (PARTITION BY pos_id) AND op <> 'delete'
"""

POSITION_HIERARCHY = f"""
WITH RECURSIVE {_POSITIONS},
reached AS (
    SELECT pos_id, pos_id AS top_pos_id, 0 AS depth FROM positions
    WHERE manager_pos_id IS NULL OR manager_pos_id NOT IN (SELECT pos_id FROM positions)
    UNION ALL
    SELECT p.pos_id, top_pos_id, depth + 1
    FROM reached JOIN positions p ON p.manager_pos_id = reached.pos_id
)
SELECT pos_id, top_pos_id, depth, depth IS NULL AS cyclic
FROM positions LEFT JOIN reached USING (pos_id)
"""

VACANCY_COUNT = rf"""
WITH {_PUBLISHED}
SELECT count(*) AS vacancy_count FROM published
WHERE 'специалист' LIKE pattern ESCAPE '\' AND create_date BETWEEN '2013-06-20' AND '2016-01-27'
"""

VACANCY_COUNTS_BY_TITLE = rf"""
WITH {_PUBLISHED}
SELECT title, year(create_date)::INTEGER AS vacancy_year, count(*) AS vacancy_count
FROM (SELECT DISTINCT pos_title AS title FROM positions)
JOIN published ON title LIKE pattern ESCAPE '\'
GROUP BY ALL
"""

_ROLLBACKS = """
steps AS (
    SELECT *, min(seq) FILTER (op = 'commit') OVER (PARTITION BY txn_id) AS commit_seq
    FROM hr_change_log WHERE txn_id IS NOT NULL QUALIFY seq < commit_seq
),
rollbacks AS (
    SELECT txn_id, seq, (SELECT max(seq) FROM steps s
                         WHERE s.op = 'savepoint' AND s.txn_id = r.txn_id AND s.seq < r.seq
                           AND s.savepoint_name = r.savepoint_name) AS since
    FROM steps r WHERE op = 'rollback_to'
)"""

_PROJECT_CHANGE = """(
    target_table = 'projects' AND op IN ('insert', 'update', 'delete') AND project_id IS NOT NULL
)"""

COMMITTED_CHANGES = f"""
WITH {_ROLLBACKS}
SELECT seq, txn_id, commit_seq, op, project_id, project_name, employees_id, amount FROM steps c
WHERE {_PROJECT_CHANGE}
  AND NOT EXISTS (FROM rollbacks r WHERE r.txn_id = c.txn_id
                    AND (r.since IS NULL OR c.seq BETWEEN r.since AND r.seq))
"""

PROJECT_TRANSACTION_REPLAY = f"""
SELECT project_id, project_name, employees_id, amount, txn_id, seq AS last_seq
FROM ({COMMITTED_CHANGES})
QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY commit_seq DESC, seq DESC) = 1
    AND op <> 'delete'
"""

TRANSACTION_OUTCOMES = f"""
WITH {_ROLLBACKS}
SELECT txn_id,
       CASE WHEN txn_id IN (SELECT txn_id FROM rollbacks WHERE since IS NULL) THEN 'spoiled'
            WHEN bool_or(op = 'commit') THEN 'committed' ELSE 'open' END AS status,
       count(*) FILTER {_PROJECT_CHANGE} AS sent,
       count(*) FILTER (seq IN (SELECT seq FROM ({COMMITTED_CHANGES}))) AS applied
FROM hr_change_log
WHERE txn_id IS NOT NULL
GROUP BY txn_id
"""
