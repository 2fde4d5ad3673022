"""DuckDB statements of what some jobs return, over the input tables as views.

They restate the jobs' rules in plain SQL so the Spark plans can be checked
against an independent engine. Only jobs whose result does not depend on
stored row order are stated.
"""

# The 50 states and DC, as a SQL list.
_STATES = (
    "('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD',"
    "'MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC',"
    "'SD','TN','TX','UT','VT','VA','WA','WV','WI','WY','DC')"
)

_FIRM_TYPES = (
    "('Skilled Nursing Facility','Assisted Living Facility',"
    "'Skilled Nursing Facility Corporation','Assisted Living Facility Corporation')"
)

_ACTIVE = "subtype IN ('Skilled Nursing Facility','Assisted Living Facility') AND status = 'Active'"
_CCN_RULE = "(subtype <> 'Skilled Nursing Facility' OR (ccn IS NOT NULL AND ccn <> ''))"

ACTIVE_SUBTYPE_FILTER_SQL = f"""
SELECT external_id, name, subtype, status, ccn, state, network_id FROM org_master WHERE {_ACTIVE}
"""

CONDITIONAL_CCN_FILTER_SQL = f"""
SELECT external_id, subtype, ccn, state, network_id FROM org_master WHERE {_ACTIVE} AND {_CCN_RULE}
"""

STATE_ALLOWLIST_FILTER_SQL = f"SELECT external_id, state FROM org_master WHERE state IN {_STATES}"

FIRM_TYPE_FILTER_SQL = f"SELECT * FROM person_roles WHERE firm_type IN {_FIRM_TYPES}"

RECODE_SUBTYPES_SQL = """
SELECT external_id, subtype,
       CASE subtype WHEN 'Skilled Nursing Facility' THEN 'SNF' WHEN 'Assisted Living Facility' THEN 'ALF' END
         AS facility_type
FROM org_master
"""

DISTINCT_PARENT_IDS_SQL = f"""
SELECT DISTINCT network_id FROM org_master WHERE {_ACTIVE} AND network_id IS NOT NULL
"""

PARENT_COMPANY_DISCOVERY_SQL = f"""
SELECT external_id, name, subtype, status, state FROM org_master
WHERE external_id IN (SELECT network_id FROM org_master WHERE {_ACTIVE} AND network_id IS NOT NULL)
"""

ROLES_IN_ALLOWED_STATES_SQL = f"""
SELECT person_id, title, firm_type, employer_id, employer_name FROM person_roles
WHERE firm_type IN {_FIRM_TYPES}
  AND employer_id IN (SELECT external_id FROM org_master WHERE state IN {_STATES})
"""

FACILITY_COMPANY_EDGES_SQL = f"""
SELECT f.external_id AS facility_external_id, f.name AS facility_name,
       p.external_id AS company_external_id, p.name AS company_name,
       f.network_name, 'Facility-Company' AS association_type
FROM org_master f JOIN org_master p ON p.external_id = f.network_id
WHERE f.{_ACTIVE.replace(" AND status", " AND f.status")} AND {_CCN_RULE.replace("subtype", "f.subtype").replace("ccn", "f.ccn")}
"""

CONTACT_FACILITY_EDGES_SQL = f"""
SELECT person_id AS contact_external_id, first_name || ' ' || last_name AS contact_name,
       employer_id AS facility_external_id, employer_name AS facility_name,
       title AS contact_title, 'Contact-Facility' AS association_type
FROM person_roles
WHERE firm_type IN {_FIRM_TYPES}
  AND employer_id IN (SELECT external_id FROM org_master WHERE state IN {_STATES})
"""

CONTACT_COMPANY_EDGES_SQL = f"""
WITH fc AS ({FACILITY_COMPANY_EDGES_SQL}),
roles AS (
  SELECT * FROM person_roles
  WHERE firm_type IN {_FIRM_TYPES}
    AND employer_id IN (SELECT external_id FROM org_master WHERE state IN {_STATES})
)
SELECT r.person_id AS contact_external_id, r.first_name || ' ' || r.last_name AS contact_name,
       fc.company_external_id, fc.company_name, r.title AS contact_title,
       'Contact-Company' AS association_type
FROM roles r JOIN fc ON fc.facility_external_id = r.employer_id
"""

COMPOSE_PERSON_NAMES_SQL = "SELECT person_id, first_name || ' ' || last_name AS full_name FROM person_roles"

DUPLICATE_KEY_PROFILE_SQL = f"""
SELECT count(*)::BIGINT AS total_rows, count(DISTINCT person_id)::BIGINT AS distinct_keys,
       (count(*) - count(DISTINCT person_id))::BIGINT AS duplicate_rows
FROM person_roles WHERE firm_type IN {_FIRM_TYPES}
"""

FIRM_TYPE_COUNTS_SQL = """
SELECT firm_type, count(*)::BIGINT AS rows,
       (row_number() OVER (ORDER BY count(*) DESC, firm_type))::INTEGER AS rank
FROM person_roles WHERE firm_type IS NOT NULL GROUP BY firm_type
"""

APPROX_PEOPLE_PER_EMPLOYER_SQL = f"""
SELECT employer_id, count(DISTINCT person_id)::BIGINT AS approx_people, count(*)::BIGINT AS role_rows
FROM person_roles WHERE firm_type IN {_FIRM_TYPES} AND employer_id IS NOT NULL GROUP BY employer_id
"""

COMPANY_FACILITY_COUNTS_SQL = f"""
WITH fc AS ({FACILITY_COMPANY_EDGES_SQL}),
cc AS ({CONTACT_COMPANY_EDGES_SQL})
SELECT a.company_external_id, a.facilities, a.facility_links, coalesce(b.contact_links, 0)::BIGINT AS contact_links
FROM (SELECT company_external_id, count(DISTINCT facility_external_id)::BIGINT AS facilities,
             count(*)::BIGINT AS facility_links FROM fc GROUP BY company_external_id) a
LEFT JOIN (SELECT company_external_id, count(*)::BIGINT AS contact_links FROM cc GROUP BY company_external_id) b
  USING (company_external_id)
"""

FILL_DEFAULTS_SQL = """
SELECT 'facility' AS entity, record_id, coalesce(status_a, 'None') AS status_a, coalesce(status_b, 'None') AS status_b,
       NULL::BIGINT AS customers_a, NULL::BIGINT AS customers_b, NULL::BIGINT AS prospects_a, NULL::BIGINT AS prospects_b
FROM crm_facilities
UNION ALL
SELECT 'company', record_id, NULL, NULL, coalesce(customers_a, 0), coalesce(customers_b, 0),
       coalesce(prospects_a, 0), coalesce(prospects_b, 0)
FROM crm_companies
"""

PROTECTED_RECORD_FLAGS_SQL = """
SELECT 'facility' AS entity, record_id,
       coalesce(status_a IN ('Customer', 'Prospect'), false) OR coalesce(status_b IN ('Customer', 'Prospect'), false)
         AS protected
FROM crm_facilities
UNION ALL
SELECT 'company', record_id,
       greatest(coalesce(customers_a, 0), coalesce(customers_b, 0), coalesce(prospects_a, 0), coalesce(prospects_b, 0)) > 0
FROM crm_companies
"""

STANDARDIZE_ZIPS_SQL = """
SELECT external_id, zip,
       CASE WHEN zip IS NULL OR zip = '' THEN NULL
            ELSE lpad(left(regexp_replace(replace(zip, '.0', ''), '[^0-9]', '', 'g'), 5), 5, '0') END AS zip_clean
FROM org_master
"""

# The Unicode white space characters stripped from values, as a DuckDB string
# (the same set as synclane.functions.standardize.WHITE_SPACE).
_WS = "(" + " || ".join(f"chr({c})" for c in (
    9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288)) + ")"

STANDARDIZE_PHONES_SQL = f"""
WITH d AS (SELECT external_id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM org_master)
SELECT external_id, phone,
       CASE WHEN length(digits) = 10
              THEN '(' || substr(digits, 1, 3) || ') ' || substr(digits, 4, 3) || '-' || substr(digits, 7, 4)
            WHEN length(digits) = 11 AND digits LIKE '1%'
              THEN '(' || substr(digits, 2, 3) || ') ' || substr(digits, 5, 3) || '-' || substr(digits, 8, 4)
            ELSE nullif(trim(phone, {_WS}), '') END AS phone_clean
FROM d
"""

STANDARDIZE_NPIS_SQL = f"""
WITH t AS (SELECT external_id, npi, trim(npi, {_WS}) AS s FROM org_master)
SELECT external_id, npi,
       CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(TRY_CAST(trunc(TRY_CAST(s AS DECIMAL(38, 18))) AS BIGINT) AS VARCHAR) END AS npi_clean
FROM t
"""

NORMALIZE_EMAIL_KEYS_SQL = f"""
SELECT person_id, email, nullif(lower(trim(email, {_WS})), '') AS email_key FROM person_roles
"""

MERGE_STREET_LINES_SQL = f"""
SELECT external_id, trim(coalesce(street, '') || ' ' || coalesce(street2, ''), {_WS}) AS street_line FROM org_master
"""


def _key_sql(value: str) -> str:
    """An exported id read as a 64-bit key: plain digits keep their integer
    digits as text; a number with an exponent goes through a decimal."""
    s = f"trim({value}, {_WS})"
    return (
        f"CASE WHEN regexp_full_match({s}, '[0-9]+(\\.[0-9]*)?') "
        f"THEN TRY_CAST(regexp_extract({s}, '^([0-9]+)', 1) AS BIGINT) "
        f"WHEN regexp_full_match({s}, '[0-9]+(\\.[0-9]*)?[eE][+-]?[0-9]+') "
        f"THEN TRY_CAST(trunc(TRY_CAST({s} AS DECIMAL(38, 18))) AS BIGINT) END"
    )


COERCE_KEYS_SQL = f"""
SELECT 'facility' AS entity, record_id, {_key_sql("external_id")} AS external_key FROM crm_facilities
UNION ALL SELECT 'company', record_id, {_key_sql("external_id")} FROM crm_companies
UNION ALL SELECT 'contact', record_id, {_key_sql("external_id")} FROM crm_contacts
"""

EXPLODE_ID_LISTS_SQL = f"""
WITH lists AS (
  SELECT 'Facility-Company' AS edge_type, record_id, string_split(company_ids, ';') AS ids
  FROM crm_facilities WHERE company_ids IS NOT NULL
  UNION ALL SELECT 'Contact-Facility', record_id, string_split(facility_ids, ';')
  FROM crm_contacts WHERE facility_ids IS NOT NULL
  UNION ALL SELECT 'Contact-Company', record_id, string_split(company_ids, ';')
  FROM crm_contacts WHERE company_ids IS NOT NULL
),
tokens AS (
  SELECT edge_type, record_id, unnest(ids) AS token, (generate_subscripts(ids, 1) - 1)::INTEGER AS position
  FROM lists
)
SELECT edge_type, record_id, position, {_key_sql("token")} AS association_id
FROM tokens WHERE {_key_sql("token")} IS NOT NULL
"""

# The organisation feed's columns in schema order.
_ORG_COLUMNS = (
    "external_id", "name", "subtype", "status", "ccn", "street", "street2", "city", "state", "zip",
    "phone", "npi", "website", "beds", "network_id", "network_name",
)

COLUMN_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i}::INTEGER AS position, count(*)::BIGINT AS total_rows, "
    f"count({c})::BIGINT AS non_null FROM org_master"
    for i, c in enumerate(_ORG_COLUMNS, start=1)
)

STALE_TARGET_LINKS_SQL = f"""
WITH cur AS ({EXPLODE_ID_LISTS_SQL})
SELECT edge_type, record_id, position, association_id FROM cur
WHERE (edge_type IN ('Facility-Company', 'Contact-Company')
       AND NOT EXISTS (SELECT 1 FROM crm_companies c WHERE c.record_id = cur.association_id))
   OR (edge_type = 'Contact-Facility'
       AND NOT EXISTS (SELECT 1 FROM crm_facilities f WHERE f.record_id = cur.association_id))
"""

PERSON_EMPLOYER_HISTORY_SQL = f"""
WITH per_employer AS (
  SELECT person_id, employer_id, count(*)::BIGINT AS role_rows FROM person_roles
  WHERE firm_type IN {_FIRM_TYPES} AND employer_id IS NOT NULL GROUP BY person_id, employer_id
)
SELECT person_id, employer_id, role_rows, (count(*) OVER (PARTITION BY person_id))::BIGINT AS employers
FROM per_employer QUALIFY count(*) OVER (PARTITION BY person_id) > 1
"""

DUCKDB_SQL = {
    "active_subtype_filter": ACTIVE_SUBTYPE_FILTER_SQL,
    "conditional_ccn_filter": CONDITIONAL_CCN_FILTER_SQL,
    "state_allowlist_filter": STATE_ALLOWLIST_FILTER_SQL,
    "firm_type_filter": FIRM_TYPE_FILTER_SQL,
    "recode_subtypes": RECODE_SUBTYPES_SQL,
    "distinct_parent_ids": DISTINCT_PARENT_IDS_SQL,
    "parent_company_discovery": PARENT_COMPANY_DISCOVERY_SQL,
    "roles_in_allowed_states": ROLES_IN_ALLOWED_STATES_SQL,
    "facility_company_edges": FACILITY_COMPANY_EDGES_SQL,
    "contact_facility_edges": CONTACT_FACILITY_EDGES_SQL,
    "contact_company_edges": CONTACT_COMPANY_EDGES_SQL,
    "compose_person_names": COMPOSE_PERSON_NAMES_SQL,
    "duplicate_key_profile": DUPLICATE_KEY_PROFILE_SQL,
    "firm_type_counts": FIRM_TYPE_COUNTS_SQL,
    "approx_people_per_employer": APPROX_PEOPLE_PER_EMPLOYER_SQL,
    "company_facility_counts": COMPANY_FACILITY_COUNTS_SQL,
    "fill_defaults": FILL_DEFAULTS_SQL,
    "protected_record_flags": PROTECTED_RECORD_FLAGS_SQL,
    "standardize_zips": STANDARDIZE_ZIPS_SQL,
    "standardize_phones": STANDARDIZE_PHONES_SQL,
    "standardize_npis": STANDARDIZE_NPIS_SQL,
    "normalize_email_keys": NORMALIZE_EMAIL_KEYS_SQL,
    "merge_street_lines": MERGE_STREET_LINES_SQL,
    "coerce_keys": COERCE_KEYS_SQL,
    "explode_id_lists": EXPLODE_ID_LISTS_SQL,
    "column_completeness": COLUMN_COMPLETENESS_SQL,
    "stale_target_links": STALE_TARGET_LINKS_SQL,
    "person_employer_history": PERSON_EMPLOYER_HISTORY_SQL,
}
