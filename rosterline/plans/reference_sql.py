"""Independent SQL statements of what the engine's queries return, with default parameters.

Each constant is a plain SQL query (DuckDB dialect) over the engine's tables
registered as views under their own names.  They restate the queries
declaratively, set-based and without the engine's plans, and the test suite
compares the engine's results with them.  Defaults: country 4 (code PE,
roster level 3), category ACTIVES, multiple false, period 0, as_of
2026-05-22 12:00:00 UTC, 3 recent cycles.
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2026-05-22 12:00:00+00'"
BEFORE = "TIMESTAMPTZ '2026-04-12 12:00:00+00'"

# Distinct unit-cycle rows linked to their parent row of the same cycle.
LINKED_UNITS_CTE = """
u AS (SELECT DISTINCT * FROM commercial_structure),
ukeys AS (SELECT DISTINCT country, company, business_model, structure_level, structure_code,
                 operational_cycle, structure_name FROM commercial_structure),
linked AS (
  SELECT u.*, p.structure_name AS parent_structure_name
  FROM u JOIN ukeys p
    ON p.country = u.country AND p.company = u.company AND p.business_model = u.business_model
   AND p.structure_level = u.parent_structure_level AND p.structure_code = u.parent_structure_code
   AND p.operational_cycle = u.operational_cycle)"""


def roster_cte(name: str, as_of: str, country: int = 4, level: int = 3) -> str:
    """Current roster of ``country`` (roster ``level``) at ``as_of`` as a CTE called ``name``."""
    return f"""
{name}_ranked AS (
  SELECT *, rank() OVER (PARTITION BY country, company, business_model, brm_person_uid
                         ORDER BY created_at DESC NULLS FIRST) AS rk
  FROM business_relation WHERE country = {country} AND role = 1 AND "function" = 1),
{name}_latest AS (
  SELECT * FROM {name}_ranked
  WHERE rk = 1 AND business_status_code IS NOT NULL AND business_status_code NOT IN (2, 4)
    AND structure_level = {level}),
{name}_open AS (
  SELECT * FROM linked WHERE country = {country} AND structure_level = {level}
    AND start_date <= {as_of} AND end_date >= {as_of}),
{name} AS (
  SELECT DISTINCT l.country, l.company, l.business_model, l.structure_level, l.structure_code,
         l.person_code, i.person_uid AS person_id, o.operational_cycle
  FROM {name}_latest l
  JOIN (SELECT DISTINCT brm_person_uid, person_uid FROM brm_person) i
    ON i.brm_person_uid = l.brm_person_uid
  JOIN {name}_open o
    ON o.country = l.country AND o.company = l.company AND o.business_model = l.business_model
   AND o.structure_level = l.structure_level AND o.structure_code = l.structure_code)"""


def rules_cte(country: int = 4, category: str = "ACTIVES", multiple: bool = False,
              period: int = 0) -> str:
    """Type-1 rules of a country and category with the schedule filter, as a CTE ``rules``."""
    period_filter = f"AND ss.execution_period = {period}" if period > 0 else ""
    return f"""
rules AS (
  SELECT s.country, s.company, s.business_model, s.segmentation_uid, s.segmentation_id,
         ss.subsegmentation_uid, ss.subsegmentation_id, ss.index_code, ss.index_value,
         ss.subsegmentation_function, ss.execution_period, ss.execution_multiple
  FROM subsegmentation ss JOIN segmentation s ON s.segmentation_uid = ss.segmentation_uid
  WHERE s.country = {country} AND s.segmentation_type = 1
    AND s.segmentationcategory_id IN (SELECT segmentationcategory_id FROM segmentation_category
                                      WHERE segmentationcategory_name = '{category}')
    AND ss.subsegmentation_function IS NOT NULL AND ss.execution_multiple IS NOT NULL
    AND ss.execution_multiple = {str(bool(multiple)).lower()} {period_filter})"""


# Type-1 ACTIVES rules of country 4 with multiple = false and no period filter.
RULES_CTE = rules_cte()

CANDIDATES_CTE = """
cand AS (
  SELECT DISTINCT r.country, r.company, r.business_model, r.person_id, x.subsegmentation_uid,
         x.subsegmentation_id, x.subsegmentation_function, x.segmentation_uid, x.segmentation_id,
         r.operational_cycle, r.person_code, r.structure_level, r.structure_code, x.index_code,
         x.index_value, CASE r.country WHEN 4 THEN 'PE' WHEN 1 THEN 'BR' END AS country_code
  FROM roster r JOIN rules x
    ON x.country = r.country AND x.company = r.company AND x.business_model = r.business_model)"""

CURRENT_CTE = """
cur AS (
  SELECT country, company, business_model, person_id, subsegmentation_id, status, row_uid,
         created_at, created_by
  FROM (SELECT *, row_number() OVER (PARTITION BY company, country, person_id, subsegmentation_id
                                     ORDER BY created_at DESC, row_uid DESC) AS rn
        FROM person_subsegmentation)
  WHERE rn = 1)"""

BASE_CTE = """
base AS (
  SELECT c.*, CASE WHEN h.row_uid IS NOT NULL THEN struct_pack(
           country := h.country, company := h.company, business_model := h.business_model,
           person_id := h.person_id, subsegmentation_id := h.subsegmentation_id,
           status := h.status, row_uid := h.row_uid, created_at := h.created_at,
           created_by := h.created_by) END AS current
  FROM cand c LEFT JOIN cur h
    ON h.company = c.company AND h.country = c.country AND h.person_id = c.person_id
   AND h.subsegmentation_id = c.subsegmentation_id)"""

INDEX_BUNDLE_CTE = """
ibundle AS (
  SELECT b.*, struct_pack(index_code := i.index_code, index_value := i.index_value,
                          operational_cycle := i.operational_cycle) AS consultant_index
  FROM base b JOIN consultant_index i
    ON i.country = b.country AND i.company = b.company AND i.business_model = b.business_model
   AND i.consultant_code = b.person_code AND i.operational_cycle = b.operational_cycle
   AND i.index_code = b.index_code
  WHERE b.index_code IS NOT NULL)"""


def _with(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",".join(ctes) + "\n"


OPEN_UNITS_SQL = _with(LINKED_UNITS_CTE) + f"""
SELECT country, company, business_model, structure_level, structure_code, structure_name,
       parent_structure_level, parent_structure_code, parent_structure_name, operational_cycle
FROM linked
WHERE country = 4 AND structure_level = 3 AND start_date <= {AS_OF} AND end_date >= {AS_OF}"""

UNIT_PARENT_LINK_SQL = _with(LINKED_UNITS_CTE) + """
SELECT country, company, business_model, structure_level, structure_code, structure_name,
       parent_structure_level, parent_structure_code, parent_structure_name, operational_cycle,
       start_date, end_date
FROM linked"""


def _recent_cycles_sql(partition: str) -> str:
    return _with(LINKED_UNITS_CTE) + f"""
, l AS (SELECT DISTINCT country, company, business_model, structure_level, structure_code,
               operational_cycle FROM linked
        WHERE country = 4 AND structure_level = 3 AND start_date < {AS_OF}),
r AS (SELECT *, rank() OVER (PARTITION BY {partition} ORDER BY operational_cycle DESC) AS rank_id
      FROM l)
SELECT country, company, business_model, structure_level, structure_code,
       operational_cycle AS last_cycles, CAST(rank_id AS INTEGER) AS rank_id
FROM r WHERE rank_id <= 3"""


RECENT_UNIT_CYCLES_SQL = _recent_cycles_sql("structure_code")
RECENT_UNIT_CYCLES_BY_TENANT_SQL = _recent_cycles_sql(
    "country, company, business_model, structure_level, structure_code")

ANCESTRY_CTE = """
link AS (SELECT country, company, business_model, operational_cycle, structure_level AS cl,
                structure_code AS cc, parent_structure_level AS al, parent_structure_code AS ac
         FROM linked),
walk AS (
  SELECT country, company, business_model, operational_cycle, cl AS structure_level,
         cc AS structure_code, al AS ancestor_level, ac AS ancestor_code, 1 AS depth
  FROM link
  UNION ALL
  SELECT w.country, w.company, w.business_model, w.operational_cycle, w.structure_level,
         w.structure_code, l.al, l.ac, w.depth + 1
  FROM walk w JOIN link l
    ON l.country = w.country AND l.company = w.company AND l.business_model = w.business_model
   AND l.operational_cycle = w.operational_cycle AND l.cl = w.ancestor_level
   AND l.cc = w.ancestor_code)"""

UNIT_ANCESTRY_SQL = _with(LINKED_UNITS_CTE, ANCESTRY_CTE) + """
SELECT country, company, business_model, structure_level, structure_code, operational_cycle,
       ancestor_level, ancestor_code, CAST(depth AS INTEGER) AS depth
FROM walk"""

LATEST_RELATIONS_SQL = """
WITH k AS (
  SELECT *, rank() OVER (PARTITION BY country, company, business_model, brm_person_uid
                         ORDER BY created_at DESC NULLS FIRST) AS rk
  FROM business_relation WHERE country = 4 AND role = 1 AND "function" = 1)
SELECT DISTINCT country, company, business_model, brm_person_uid, structure_level, structure_code,
       person_code, business_status_code, cycle, name, "function", role, created_at
FROM k WHERE rk = 1 AND business_status_code IS NOT NULL AND business_status_code NOT IN (2, 4)"""

CURRENT_ROSTER_SQL = _with(LINKED_UNITS_CTE, roster_cte("roster", AS_OF)) + "SELECT * FROM roster"

FIRST_CYCLE_BY_PERSON_SQL = """
SELECT person_code, min(cycle) AS first_cycle
FROM business_relation r
WHERE business_status_code = 3 AND country = 4 AND person_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM business_relation t
                  WHERE t.business_status_code = 4 AND t.brm_person_uid = r.brm_person_uid)
GROUP BY person_code"""

ROSTER_SIZE_BY_UNIT_SQL = _with(LINKED_UNITS_CTE, roster_cte("roster", AS_OF)) + """
SELECT country, company, business_model, structure_level, structure_code, operational_cycle,
       count(DISTINCT person_id) AS people
FROM roster
GROUP BY country, company, business_model, structure_level, structure_code, operational_cycle"""

ROSTER_ROLLUP_BY_ANCESTOR_SQL = _with(LINKED_UNITS_CTE, roster_cte("roster", AS_OF), ANCESTRY_CTE) + """
, reach AS (
  SELECT country, company, business_model, structure_level, structure_code, operational_cycle,
         person_id FROM roster
  UNION
  SELECT r.country, r.company, r.business_model, w.ancestor_level, w.ancestor_code,
         r.operational_cycle, r.person_id
  FROM roster r JOIN walk w
    ON w.country = r.country AND w.company = r.company AND w.business_model = r.business_model
   AND w.operational_cycle = r.operational_cycle AND w.structure_level = r.structure_level
   AND w.structure_code = r.structure_code)
SELECT country, company, business_model, structure_level, structure_code, operational_cycle,
       count(DISTINCT person_id) AS people
FROM reach
GROUP BY country, company, business_model, structure_level, structure_code, operational_cycle"""

ROSTER_UNIT_MOVES_SQL = _with(LINKED_UNITS_CTE, roster_cte("r_before", BEFORE),
                              roster_cte("r_after", AS_OF)) + """
, b AS (SELECT country, company, business_model, person_id,
               list_sort(list(DISTINCT structure_code)) AS units_before
        FROM r_before GROUP BY country, company, business_model, person_id),
a AS (SELECT country, company, business_model, person_id,
             list_sort(list(DISTINCT structure_code)) AS units_after
      FROM r_after GROUP BY country, company, business_model, person_id)
SELECT b.country, b.company, b.business_model, b.person_id, b.units_before, a.units_after
FROM b JOIN a USING (country, company, business_model, person_id)
WHERE b.units_before <> a.units_after"""

RELATIONS_WITHOUT_PERSON_MAPPING_SQL = """
SELECT country, company, business_model, brm_person_uid, count(*) AS versions
FROM business_relation r
WHERE NOT EXISTS (SELECT 1 FROM brm_person p WHERE p.brm_person_uid = r.brm_person_uid)
GROUP BY country, company, business_model, brm_person_uid"""

CATEGORY_BY_NAME_SQL = """
SELECT segmentationcategory_id, segmentationcategory_name
FROM segmentation_category WHERE segmentationcategory_name = 'ACTIVES'"""

RULES_BY_CATEGORY_SQL = _with(RULES_CTE) + """
SELECT country, company, business_model, segmentation_uid, segmentation_id, subsegmentation_uid,
       subsegmentation_id, index_code, index_value, subsegmentation_function, execution_period,
       execution_multiple
FROM rules"""

CANDIDATES_SQL = _with(LINKED_UNITS_CTE, roster_cte("roster", AS_OF), RULES_CTE,
                       CANDIDATES_CTE) + "SELECT * FROM cand"

CURRENT_MEMBERSHIP_SQL = _with(CURRENT_CTE) + "SELECT * FROM cur"

BASE_WITH_STATE_SQL = _with(LINKED_UNITS_CTE, roster_cte("roster", AS_OF), RULES_CTE,
                            CANDIDATES_CTE, CURRENT_CTE, BASE_CTE) + "SELECT * FROM base"

INDEX_BUNDLE_SQL = _with(LINKED_UNITS_CTE, roster_cte("roster", AS_OF), RULES_CTE, CANDIDATES_CTE,
                         CURRENT_CTE, BASE_CTE, INDEX_BUNDLE_CTE) + "SELECT * FROM ibundle"

PERFORMANCE_INDEX_RESULTS_SQL = _with(LINKED_UNITS_CTE, roster_cte("roster", AS_OF), RULES_CTE,
                                      CANDIDATES_CTE, CURRENT_CTE, BASE_CTE,
                                      INDEX_BUNDLE_CTE) + """
SELECT country, company, business_model, person_id, subsegmentation_uid, subsegmentation_id,
       operational_cycle, structure_code, index_value AS target,
       trunc(consultant_index.index_value) AS measured, current.status AS previous_status,
       coalesce(trunc(consultant_index.index_value) = index_value, false) AS result
FROM ibundle"""

CANDIDATE_ORDERS_CTE = """
corders AS (
  SELECT DISTINCT o.* FROM sales_consultant_order o
  WHERE EXISTS (SELECT 1 FROM base b
                WHERE b.company = o.company_id AND b.country_code = o.country_code
                  AND b.business_model = o.business_model_id AND b.person_id = o.person_id))"""

CANDIDATE_ORDERS_SQL = _with(LINKED_UNITS_CTE, roster_cte("roster", AS_OF), RULES_CTE,
                             CANDIDATES_CTE, CURRENT_CTE, BASE_CTE,
                             CANDIDATE_ORDERS_CTE) + "SELECT * FROM corders"

ORDERS_WITH_TITLES_SQL = _with(LINKED_UNITS_CTE, roster_cte("roster", AS_OF), RULES_CTE,
                               CANDIDATES_CTE, CURRENT_CTE, BASE_CTE, CANDIDATE_ORDERS_CTE) + """
SELECT o.order_uid, o.person_id, o.company_id, o.country_code, o.business_model_id, o.order_cycle,
       o.status_id, t.due_date, t.paid
FROM corders o LEFT JOIN debit_titles t
  ON t.company_id = o.company_id AND t.country_code = o.country_code
 AND t.business_model_id = o.business_model_id AND t.person_id = o.person_id
 AND t.order_uid = o.order_uid"""

CANDIDATE_PROFILES_SQL = _with(LINKED_UNITS_CTE, roster_cte("roster", AS_OF), RULES_CTE,
                               CANDIDATES_CTE, CURRENT_CTE, BASE_CTE) + """
SELECT DISTINCT p.person_id, p.country_id AS country, p.business_model_id AS business_model,
       p.birthday, p.gender_id, p.registration_status_id, p.registration_substatus_id
FROM person_profile p WHERE p.person_id IN (SELECT person_id FROM base)"""

SEGMENT_MEMBERS_CURRENT_SQL = _with(CURRENT_CTE) + """
SELECT country, company, business_model, person_id, subsegmentation_id, created_at AS member_since
FROM cur WHERE status"""

SEGMENT_SIZE_BY_RULE_SQL = _with(CURRENT_CTE) + """
SELECT country, company, subsegmentation_id, count(DISTINCT person_id) AS members
FROM cur WHERE status GROUP BY country, company, subsegmentation_id"""

MEMBERSHIP_FLOW_BY_DAY_SQL = """
SELECT country, company, subsegmentation_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE status) AS entries, count(*) FILTER (WHERE NOT status) AS exits
FROM (SELECT DISTINCT * FROM person_subsegmentation)
GROUP BY country, company, subsegmentation_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE)"""

REDUNDANT_HISTORY_EVENTS_SQL = """
WITH o AS (
  SELECT *, lag(status) OVER w AS prev_status, lag(row_uid) OVER w AS previous_row_uid
  FROM (SELECT DISTINCT * FROM person_subsegmentation)
  WINDOW w AS (PARTITION BY company, country, person_id, subsegmentation_id
               ORDER BY created_at, row_uid))
SELECT country, company, business_model, person_id, subsegmentation_id, status, row_uid,
       created_at, created_by, previous_row_uid
FROM o
WHERE (previous_row_uid IS NULL AND NOT status)
   OR (previous_row_uid IS NOT NULL AND status = prev_status)"""

ORDERS_PER_PERSON_CYCLE_SQL = """
SELECT company_id, country_code, business_model_id, person_id, order_cycle,
       count(DISTINCT order_uid) AS orders, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM sales_consultant_order
GROUP BY company_id, country_code, business_model_id, person_id, order_cycle"""

OPEN_TITLES_PER_PERSON_SQL = f"""
SELECT company_id, country_code, business_model_id, person_id, count(*) AS open_titles,
       count(*) FILTER (WHERE due_date < {AS_OF}) AS overdue_titles,
       min(due_date) AS oldest_open_due
FROM debit_titles WHERE paid = false
GROUP BY company_id, country_code, business_model_id, person_id"""

ORPHAN_DEBIT_TITLES_SQL = """
SELECT * FROM debit_titles t
WHERE NOT EXISTS (SELECT 1 FROM sales_consultant_order o WHERE o.order_uid = t.order_uid)"""

INDEX_CORRECTIONS_SQL = """
SELECT country, company, business_model, consultant_code, operational_cycle, index_code,
       count(DISTINCT index_value) AS distinct_values, min(index_value) AS min_value,
       max(index_value) AS max_value, count(*) AS rows
FROM consultant_index
GROUP BY country, company, business_model, consultant_code, operational_cycle, index_code
HAVING count(DISTINCT index_value) >= 2"""

TABLE_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM sales_consultant_order"

VALIDATE_LOAD_CONTROL_SQL = """
SELECT table_name, count(*) AS control_rows,
       coalesce(count(*) = 1 AND regexp_matches(max(load_sql), '\\S'), false) AS valid,
       CASE WHEN count(*) = 1 THEN max(load_sql) END AS load_sql
FROM datamart_parameters GROUP BY table_name"""

MEMBERSHIP_SPELLS_SQL = """
WITH h AS (SELECT DISTINCT * FROM person_subsegmentation),
o AS (
  SELECT *, lag(status) OVER (PARTITION BY company, country, person_id, subsegmentation_id
                              ORDER BY created_at, row_uid) AS prev
  FROM h),
opens AS (SELECT * FROM o WHERE status AND (prev IS NULL OR NOT prev)),
closes AS (SELECT * FROM o WHERE NOT status AND prev)
SELECT s.country, s.company, s.person_id, s.subsegmentation_id, s.created_at AS entered_at,
       (SELECT min(c.created_at) FROM closes c
        WHERE c.company = s.company AND c.country = s.country AND c.person_id = s.person_id
          AND c.subsegmentation_id = s.subsegmentation_id
          AND (c.created_at > s.created_at OR (c.created_at = s.created_at AND c.row_uid > s.row_uid)))
         AS exited_at
FROM opens s"""

DEPARTED_MEMBERS_SQL = _with(LINKED_UNITS_CTE, roster_cte("roster", AS_OF)) + f"""
SELECT country, company, person_id, subsegmentation_id, entered_at
FROM ({MEMBERSHIP_SPELLS_SQL}) s
WHERE exited_at IS NULL AND country = 4
  AND NOT EXISTS (SELECT 1 FROM roster r WHERE r.company = s.company AND r.person_id = s.person_id)"""

SEGMENT_TRANSITION_MATRIX_SQL = """
WITH segments AS (
  SELECT DISTINCT s.company, x.subsegmentation_id AS rule
  FROM subsegmentation x JOIN segmentation s ON s.segmentation_uid = x.segmentation_uid
  WHERE s.country = 4 AND s.segmentation_type = 1
    AND s.segmentationcategory_id IN (SELECT segmentationcategory_id FROM segmentation_category
                                      WHERE segmentationcategory_name = 'ACTIVES')),
h AS (SELECT p.company, p.person_id, s.rule, p.status, p.created_at, p.row_uid,
             CAST(p.created_at AT TIME ZONE 'UTC' AS DATE) AS day
      FROM person_subsegmentation p JOIN segments s ON s.company = p.company AND s.rule = p.subsegmentation_id
      WHERE p.country = 4),
runs AS (SELECT day AS run_date, lag(day) OVER (ORDER BY day) AS previous FROM (SELECT DISTINCT day FROM h)),
newest AS (SELECT r.run_date, h.company, h.person_id, h.rule, h.status,
                  row_number() OVER (PARTITION BY r.run_date, h.company, h.person_id, h.rule
                                     ORDER BY h.created_at DESC, h.row_uid DESC) AS rn
           FROM runs r JOIN h ON h.day <= r.run_date WHERE h.person_id IS NOT NULL),
held AS (SELECT run_date, company, person_id, rule FROM newest WHERE rn = 1 AND status),
was AS (SELECT r.run_date, h.company, h.person_id, h.rule FROM runs r JOIN held h ON h.run_date = r.previous),
gone AS (SELECT * FROM was EXCEPT SELECT * FROM held),
come AS (SELECT * FROM held EXCEPT SELECT * FROM was),
steps AS (
  SELECT run_date, company, person_id, rule AS from_rule, rule AS to_rule
  FROM (SELECT * FROM was INTERSECT SELECT * FROM held)
  UNION ALL
  SELECT run_date, company, person_id, gone.rule, come.rule
  FROM gone FULL JOIN come USING (run_date, company, person_id))
SELECT run_date, CAST(4 AS INTEGER) AS country, company, from_rule, to_rule, count(DISTINCT person_id) AS people
FROM steps GROUP BY run_date, company, from_rule, to_rule"""

HIERARCHY_START_CYCLE_SQL = """
SELECT DISTINCT person_id, sales_hierarchy_cycle
FROM recommended_sales_hierarchy
WHERE sales_hierarchy_cycle IS NOT NULL
  AND person_id IN (SELECT person_id FROM person_profile WHERE country_id = 18)"""

FIRST_CYCLES_CTE = """
first_cycles AS (
  SELECT person_code, min(cycle) AS first_cycle
  FROM business_relation r
  WHERE business_status_code = 3 AND country = 4 AND person_code IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM business_relation t
                    WHERE t.business_status_code = 4 AND t.brm_person_uid = r.brm_person_uid)
  GROUP BY person_code)"""

COHORT_ORDER_RETENTION_SQL = _with(FIRST_CYCLES_CTE) + """
, cohorts AS (
  SELECT p.person_uid AS person_id, min(f.first_cycle) AS cohort_cycle
  FROM business_relation r JOIN brm_person p ON p.brm_person_uid = r.brm_person_uid
  JOIN first_cycles f ON f.person_code = r.person_code
  WHERE r.country = 4 AND p.person_uid IS NOT NULL GROUP BY p.person_uid),
calendar AS (SELECT operational_cycle AS cycle, row_number() OVER (ORDER BY operational_cycle) AS step
             FROM (SELECT DISTINCT operational_cycle FROM commercial_structure WHERE country = 4)),
bought AS (SELECT DISTINCT person_id, order_cycle FROM sales_consultant_order WHERE country_code = 'PE')
SELECT a.cycle AS cohort_cycle, b.cycle AS order_cycle, CAST(b.step - a.step AS INTEGER) AS cycles_since,
       count(*) AS people, count(o.person_id) AS buyers, count(o.person_id) / count(*) AS share
FROM cohorts c JOIN calendar a ON a.cycle = c.cohort_cycle JOIN calendar b ON b.step >= a.step
LEFT JOIN bought o ON o.person_id = c.person_id AND o.order_cycle = b.cycle
GROUP BY a.cycle, b.cycle, a.step, b.step"""

RECENT_CYCLES_CTE = f"""
recent_l AS (SELECT DISTINCT country, company, business_model, structure_level, structure_code,
                    operational_cycle FROM linked
             WHERE country = 4 AND structure_level = 3 AND start_date < {AS_OF}),
recent AS (
  SELECT * FROM (SELECT country, company, business_model, structure_level, structure_code,
                        operational_cycle AS last_cycles,
                        CAST(rank() OVER (PARTITION BY structure_code
                                          ORDER BY operational_cycle DESC) AS INTEGER) AS rank_id
                 FROM recent_l) WHERE rank_id <= 3),
unit_cycles AS (
  SELECT country, company, business_model, structure_level, structure_code,
         list(struct_pack(last_cycles := last_cycles, rank_id := rank_id)) AS cycles
  FROM recent GROUP BY ALL)"""

CONSULTANT_MART_SQL = _with(LINKED_UNITS_CTE, roster_cte("roster", AS_OF), FIRST_CYCLES_CTE, RECENT_CYCLES_CTE, CURRENT_CTE) + f"""
, people AS (
  SELECT r.country, r.company, r.business_model, r.person_id, list_sort(list(DISTINCT r.structure_code)) AS units, min(f.first_cycle) AS first_cycle
  FROM roster r LEFT JOIN first_cycles f ON f.person_code = r.person_code GROUP BY ALL),
bought AS (SELECT DISTINCT company_id, business_model_id, person_id, order_uid, order_cycle, order_date
           FROM sales_consultant_order WHERE country_code = 'PE' AND order_date <= {AS_OF}),
open AS (SELECT company_id, business_model_id, person_id, count(*) AS n, count(*) FILTER (due_date < {AS_OF}) AS overdue
         FROM debit_titles WHERE country_code = 'PE' AND NOT paid GROUP BY ALL)
SELECT p.country, p.company, p.business_model, p.person_id, p.units, p.first_cycle,
  (SELECT count(DISTINCT order_uid) FROM bought o WHERE o.company_id = p.company AND o.business_model_id = p.business_model AND o.person_id = p.person_id) AS orders,
  (SELECT count(DISTINCT order_uid) FROM bought o WHERE o.company_id = p.company AND o.business_model_id = p.business_model AND o.person_id = p.person_id
     AND o.order_cycle IN (SELECT c.last_cycles FROM recent c WHERE c.company = p.company AND c.business_model = p.business_model
                           AND list_contains(p.units, c.structure_code))) AS recent_orders,
  (SELECT max(order_date) FROM bought o WHERE o.company_id = p.company AND o.business_model_id = p.business_model AND o.person_id = p.person_id) AS last_order_date,
  coalesce(t.n, 0) AS open_titles, coalesce(t.overdue, 0) AS overdue_titles,
  coalesce((SELECT list_sort(list(DISTINCT c.subsegmentation_id)) FROM cur c
            WHERE c.status AND c.country = p.country AND c.company = p.company AND c.person_id = p.person_id), []) AS segments
FROM people p LEFT JOIN open t ON t.company_id = p.company AND t.business_model_id = p.business_model AND t.person_id = p.person_id"""

UNIT_SALES_REPORT_SQL = _with(LINKED_UNITS_CTE, ANCESTRY_CTE) + """
, bought AS (SELECT DISTINCT company_id, business_model_id, person_id, order_uid, order_cycle, order_date
             FROM sales_consultant_order WHERE country_code = 'PE'),
placed AS (SELECT r.company, r.business_model, p.person_uid, r.structure_level, r.structure_code, r.created_at
           FROM business_relation r JOIN brm_person p ON p.brm_person_uid = r.brm_person_uid
           WHERE r.country = 4 AND r.role = 1 AND r."function" = 1 AND r.created_at IS NOT NULL),
ranked AS (SELECT o.*, p.structure_level, p.structure_code, rank() OVER (PARTITION BY o.order_uid ORDER BY p.created_at DESC) AS n
           FROM bought o LEFT JOIN placed p ON p.company = o.company_id AND p.business_model = o.business_model_id
             AND p.person_uid = o.person_id AND p.created_at <= o.order_date),
own AS (SELECT DISTINCT company_id, business_model_id, person_id, order_uid, order_cycle,
               coalesce(structure_level, 0) AS l, coalesce(structure_code, 0) AS c FROM ranked WHERE n = 1),
every_unit AS (
  SELECT * FROM own
  UNION
  SELECT o.company_id, o.business_model_id, o.person_id, o.order_uid, o.order_cycle, w.ancestor_level, w.ancestor_code
  FROM own o JOIN walk w ON w.country = 4 AND w.company = o.company_id AND w.business_model = o.business_model_id
    AND w.operational_cycle = o.order_cycle AND w.structure_level = o.l AND w.structure_code = o.c)
SELECT 4 AS country, company_id AS company, business_model_id AS business_model, l AS structure_level, c AS structure_code,
       order_cycle, count(*) AS orders, count(DISTINCT person_id) AS sellers
FROM every_unit GROUP BY ALL"""

SEGMENT_ENTRY_EFFECT_SQL = f"""
WITH spells AS ({MEMBERSHIP_SPELLS_SQL}),
bought AS (SELECT DISTINCT company_id, person_id, order_uid, order_date FROM sales_consultant_order WHERE country_code = 'PE'),
known AS (SELECT row_number() OVER () AS spell, * FROM spells
          WHERE country = 4 AND entered_at - INTERVAL 960 HOUR >= (SELECT min(order_date) FROM bought) AND entered_at + INTERVAL 960 HOUR <= {AS_OF})
SELECT k.country, k.company, k.subsegmentation_id, count(DISTINCT k.spell) AS entries, count(DISTINCT k.person_id) AS people,
       count(*) FILTER (o.order_date < k.entered_at) AS orders_before, count(*) FILTER (o.order_date >= k.entered_at) AS orders_after
FROM known k LEFT JOIN bought o ON o.company_id = k.company AND o.person_id = k.person_id
  AND o.order_date >= k.entered_at - INTERVAL 960 HOUR AND o.order_date < k.entered_at + INTERVAL 960 HOUR
GROUP BY ALL"""

PROFILE_CTE = """
prof AS (
  SELECT person_id AS p_person_id, struct_pack(
           person_id := person_id, country := country_id, business_model := business_model_id,
           birthday := birthday, gender_id := gender_id,
           registration_status_id := registration_status_id,
           registration_substatus_id := registration_substatus_id) AS person
  FROM person_profile)"""

_BUNDLE_BASE = (LINKED_UNITS_CTE, roster_cte("roster", AS_OF), RULES_CTE, CANDIDATES_CTE,
                CURRENT_CTE, BASE_CTE, FIRST_CYCLES_CTE, RECENT_CYCLES_CTE, PROFILE_CTE)

INDEX_HISTORY_BUNDLE_SQL = _with(*_BUNDLE_BASE) + """
, hist AS (
  SELECT country, company, business_model, consultant_code,
         list(struct_pack(index_code := index_code, index_value := index_value,
                          operational_cycle := operational_cycle)) AS consultant_index
  FROM consultant_index GROUP BY ALL)
SELECT b.person_id, b.subsegmentation_uid, b.subsegmentation_id, b.operational_cycle, b.person_code,
       b.structure_code, b.index_code, b.index_value, b.current, p.person, h.consultant_index,
       CASE WHEN f.person_code IS NOT NULL
            THEN struct_pack(person_code := f.person_code, first_cycle := f.first_cycle) END
         AS start_cycle,
       u.cycles
FROM base b
JOIN prof p ON p.p_person_id = b.person_id
LEFT JOIN first_cycles f ON f.person_code = b.person_code
JOIN unit_cycles u ON u.country = b.country AND u.company = b.company
 AND u.business_model = b.business_model AND u.structure_level = b.structure_level
 AND u.structure_code = b.structure_code
JOIN hist h ON h.country = b.country AND h.company = b.company AND h.business_model = b.business_model
 AND h.consultant_code = b.person_code
WHERE b.index_code IS NOT NULL"""

ORDER_BUNDLE_SQL = _with(*_BUNDLE_BASE) + """
, per_person AS (
  SELECT company_id, country_code, business_model_id, person_id,
         list(struct_pack(country_code := country_code, company_id := company_id,
                          business_model_id := business_model_id, person_id := person_id,
                          order_number := order_number, order_uid := order_uid,
                          order_date := order_date, order_cycle := order_cycle,
                          status_id := status_id)) AS orders
  FROM (SELECT DISTINCT * FROM sales_consultant_order) GROUP BY ALL)
SELECT b.person_id, b.subsegmentation_uid, b.subsegmentation_id, b.operational_cycle, b.person_code,
       b.structure_code, b.current, p.person, coalesce(o.orders, []) AS orders,
       CASE WHEN f.person_code IS NOT NULL
            THEN struct_pack(person_code := f.person_code, first_cycle := f.first_cycle) END
         AS start_cycle,
       u.cycles
FROM base b
JOIN prof p ON p.p_person_id = b.person_id
LEFT JOIN first_cycles f ON f.person_code = b.person_code
JOIN unit_cycles u ON u.country = b.country AND u.company = b.company
 AND u.business_model = b.business_model AND u.structure_level = b.structure_level
 AND u.structure_code = b.structure_code
LEFT JOIN per_person o ON o.company_id = b.company AND o.country_code = b.country_code
 AND o.business_model_id = b.business_model AND o.person_id = b.person_id"""

TITLE_BUNDLE_SQL = _with(LINKED_UNITS_CTE, roster_cte("roster", AS_OF), RULES_CTE, CANDIDATES_CTE,
                         CURRENT_CTE, BASE_CTE, CANDIDATE_ORDERS_CTE) + """
, matched AS (
  SELECT t.* FROM debit_titles t
  WHERE EXISTS (SELECT 1 FROM corders o
                WHERE o.company_id = t.company_id AND o.country_code = t.country_code
                  AND o.business_model_id = t.business_model_id AND o.person_id = t.person_id
                  AND o.order_uid = t.order_uid)),
per_person AS (
  SELECT person_id,
         list(struct_pack(company_id := company_id, country_code := country_code,
                          business_model_id := business_model_id, person_id := person_id,
                          order_uid := order_uid, due_date := due_date, paid := paid)) AS titles
  FROM matched GROUP BY person_id)
SELECT b.person_id, b.subsegmentation_uid, b.subsegmentation_id, b.operational_cycle, b.person_code,
       b.structure_code, b.country_code, b.current, coalesce(t.titles, []) AS titles
FROM base b LEFT JOIN per_person t ON t.person_id = b.person_id"""

UNEVALUATED_MEMBERS_SQL = _with(LINKED_UNITS_CTE, roster_cte("roster", AS_OF), RULES_CTE,
                                CANDIDATES_CTE, CURRENT_CTE, BASE_CTE) + """
SELECT country, company, business_model, person_id, subsegmentation_uid, subsegmentation_id,
       operational_cycle, structure_code, index_code, current.created_at AS member_since,
       CASE WHEN index_code IS NULL THEN 'rule has no index code'
            WHEN person_code IS NULL THEN 'person has no person code'
            ELSE 'no index row for the open cycle' END AS reason
FROM base b
WHERE current.status
  AND NOT EXISTS (SELECT 1 FROM consultant_index i
                  WHERE i.country = b.country AND i.company = b.company
                    AND i.business_model = b.business_model AND i.consultant_code = b.person_code
                    AND i.operational_cycle = b.operational_cycle AND i.index_code = b.index_code)"""

RULE_EVALUATION_COVERAGE_SQL = _with(LINKED_UNITS_CTE, roster_cte("roster", AS_OF), RULES_CTE,
                                     CANDIDATES_CTE, CURRENT_CTE, BASE_CTE) + """
, flagged AS (
  SELECT b.*, EXISTS (SELECT 1 FROM consultant_index i
                      WHERE i.country = b.country AND i.company = b.company
                        AND i.business_model = b.business_model AND i.consultant_code = b.person_code
                        AND i.operational_cycle = b.operational_cycle
                        AND i.index_code = b.index_code) AS delivered
  FROM base b)
SELECT country, company, business_model, subsegmentation_uid, subsegmentation_id,
       count(*) AS candidates, count(*) FILTER (WHERE delivered) AS evaluable,
       count(*) FILTER (WHERE current.status) AS current_members,
       count(*) FILTER (WHERE current.status AND NOT delivered) AS members_not_evaluable
FROM flagged
GROUP BY country, company, business_model, subsegmentation_uid, subsegmentation_id"""

ROSTER_WITHOUT_PROFILE_SQL = _with(LINKED_UNITS_CTE, roster_cte("roster", AS_OF)) + """
SELECT DISTINCT country, company, business_model, structure_level, structure_code, person_id,
       operational_cycle
FROM roster r
WHERE NOT EXISTS (SELECT 1 FROM person_profile p WHERE p.person_id = r.person_id)"""

def candidates_sql(country: int, level: int, category: str, multiple: bool, period: int) -> str:
    """Candidates for non-default parameters (roster of ``country`` x its ``category`` rules)."""
    return _with(LINKED_UNITS_CTE, roster_cte("roster", AS_OF, country, level),
                 rules_cte(country, category, multiple, period), CANDIDATES_CTE) + "SELECT * FROM cand"


# Query name -> reference SQL for queries whose arrays have no significant order: compare
# them with the elements of every array sorted.
UNORDERED_ARRAY_SQL: dict[str, str] = {
    "index_history_bundle": INDEX_HISTORY_BUNDLE_SQL,
    "order_bundle": ORDER_BUNDLE_SQL,
    "title_bundle": TITLE_BUNDLE_SQL,
}

# Query name -> reference SQL, for the queries whose result can be stated exactly.
REFERENCE_SQL: dict[str, str] = {
    "open_units": OPEN_UNITS_SQL,
    "unit_parent_link": UNIT_PARENT_LINK_SQL,
    "recent_unit_cycles": RECENT_UNIT_CYCLES_SQL,
    "recent_unit_cycles_by_tenant": RECENT_UNIT_CYCLES_BY_TENANT_SQL,
    "unit_ancestry": UNIT_ANCESTRY_SQL,
    "latest_relations": LATEST_RELATIONS_SQL,
    "current_roster": CURRENT_ROSTER_SQL,
    "first_cycle_by_person": FIRST_CYCLE_BY_PERSON_SQL,
    "roster_size_by_unit": ROSTER_SIZE_BY_UNIT_SQL,
    "roster_rollup_by_ancestor": ROSTER_ROLLUP_BY_ANCESTOR_SQL,
    "roster_unit_moves": ROSTER_UNIT_MOVES_SQL,
    "relations_without_person_mapping": RELATIONS_WITHOUT_PERSON_MAPPING_SQL,
    "category_by_name": CATEGORY_BY_NAME_SQL,
    "rules_by_category": RULES_BY_CATEGORY_SQL,
    "candidates": CANDIDATES_SQL,
    "current_membership": CURRENT_MEMBERSHIP_SQL,
    "base_with_state": BASE_WITH_STATE_SQL,
    "index_bundle": INDEX_BUNDLE_SQL,
    "performance_index_results": PERFORMANCE_INDEX_RESULTS_SQL,
    "candidate_orders": CANDIDATE_ORDERS_SQL,
    "orders_with_titles": ORDERS_WITH_TITLES_SQL,
    "candidate_profiles": CANDIDATE_PROFILES_SQL,
    "segment_members_current": SEGMENT_MEMBERS_CURRENT_SQL,
    "segment_size_by_rule": SEGMENT_SIZE_BY_RULE_SQL,
    "membership_flow_by_day": MEMBERSHIP_FLOW_BY_DAY_SQL,
    "redundant_history_events": REDUNDANT_HISTORY_EVENTS_SQL,
    "membership_spells": MEMBERSHIP_SPELLS_SQL,
    "departed_members": DEPARTED_MEMBERS_SQL,
    "segment_transition_matrix": SEGMENT_TRANSITION_MATRIX_SQL,
    "cohort_order_retention": COHORT_ORDER_RETENTION_SQL,
    "consultant_mart": CONSULTANT_MART_SQL,
    "unit_sales_report": UNIT_SALES_REPORT_SQL,
    "segment_entry_effect": SEGMENT_ENTRY_EFFECT_SQL,
    "hierarchy_start_cycle": HIERARCHY_START_CYCLE_SQL,
    "unevaluated_members": UNEVALUATED_MEMBERS_SQL,
    "roster_without_profile": ROSTER_WITHOUT_PROFILE_SQL,
    "rule_evaluation_coverage": RULE_EVALUATION_COVERAGE_SQL,
    "orders_per_person_cycle": ORDERS_PER_PERSON_CYCLE_SQL,
    "open_titles_per_person": OPEN_TITLES_PER_PERSON_SQL,
    "orphan_debit_titles": ORPHAN_DEBIT_TITLES_SQL,
    "index_corrections": INDEX_CORRECTIONS_SQL,
    "table_row_count": TABLE_ROW_COUNT_SQL,
    "validate_load_control": VALIDATE_LOAD_CONTROL_SQL,
}
