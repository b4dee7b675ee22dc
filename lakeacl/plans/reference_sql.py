"""Reference SQL for queries whose result plain SQL can state, for checking the jobs.

Each constant is DuckDB SQL over the project tables registered as views under their own
names. It restates the query's definition directly (prefix tests instead of ancestor
joins, string functions instead of parsed structures), so agreement between the two is
evidence that both read the definition the same way.
"""

STORAGE_URL_REWRITE_SQL = r"""
with locs as (
  select distinct db_location_uri as location from hive_dbs where db_location_uri is not null
  union select distinct location from hive_sds where location is not null),
s as (select location, regexp_replace(location, '/+$', '') as l from locs)
select location,
  case
    when regexp_matches(l, '^abfss?://[^@/]+@[^/]+(/.*)?$') then
      'https://' || regexp_extract(l, '^abfss?://([^@/]+)@([^/]+)(/.*)?$', 2) || '/'
      || regexp_extract(l, '^abfss?://([^@/]+)@([^/]+)(/.*)?$', 1)
      || regexp_extract(l, '^abfss?://([^@/]+)@([^/]+)(/.*)?$', 3)
    when starts_with(l, 'hdfs://') and strpos(l, '/warehouse') > 0 then
      'https://lake01.dfs.core.example/warehouse' || substr(l, strpos(l, '/warehouse') + 10)
  end as url
from s
"""

HIVE_POLICY_FILTER_SQL = r"""
select distinct poll_id, repository_name, id, repository_type, databases
from policy_pages
where lower(trim(repository_type)) = 'hive' and tables is not null
  and databases is not null and trim(databases) <> ''
"""

POLICY_NORMALIZE_SQL = r"""
with d as (select distinct on (poll_id, repository_name, id) * from policy_pages)
select poll_id, repository_name, id,
  case when trim(policy_name) = '' or lower(trim(policy_name)) = 'nan' then null else trim(policy_name) end as name,
  case when trim(databases) = '' or lower(trim(databases)) = 'nan' then null else trim(databases) end as databases,
  case when trim(tables) = '' or lower(trim(tables)) = 'nan' then null else trim(tables) end as tables,
  case when trim(table_type) = '' or lower(trim(table_type)) = 'nan' then null else trim(table_type) end
    as table_type,
  lower(trim(repository_type)) as service_type,
  case when is_enabled then 'Enabled' when not is_enabled then 'Disabled' end as status
from d
"""

LIVE_SOURCE_STAGE_SQL = r"""
with live as (select source_id from policy_sources where lower(trim(status)) = 'live'),
latest as (select source_id, max(polled_at) as polled_at from policy_pages
           where source_id in (select source_id from live) group by source_id)
select distinct p.source_id, p.repository_name, p.id, p.policy_name, p.repository_type, p.polled_at
from policy_pages p join latest l on p.source_id = l.source_id and p.polled_at = l.polled_at
"""

POLICY_INGEST_SQL = r"""
with live as (select source_id from policy_sources where lower(trim(status)) = 'live'),
latest as (select source_id, max(polled_at) as polled_at from policy_pages
           where source_id in (select source_id from live) group by source_id),
staged as (
  select distinct on (p.poll_id, p.repository_name, p.id) p.*
  from policy_pages p join latest l on p.source_id = l.source_id and p.polled_at = l.polled_at),
hive as (
  select repository_name, id, trim(policy_name) as policy_name, is_enabled, trim(databases) as databases,
         trim(tables) as tables, trim(table_type) as table_type,
         coalesce(len(perm_map_list), 0) as n_items
  from staged
  where lower(trim(repository_type)) = 'hive' and tables is not null and databases is not null
    and trim(databases) <> ''),
kept as (
  select * from hive
  where trim(policy_name) not in (select trim(identifier) from exclusion_rules where upper(trim(type)) = 'P')
    and lower(databases) <> 'information_schema'),
elems as (
  select repository_name, id, lower(trim(e)) as e from kept, unnest(string_split(databases, ',')) as t(e)),
resolved as (
  select distinct el.repository_name, el.id, d.name
  from elems el join hive_dbs d on
    (el.e = '*') or (el.e <> '*' and ends_with(el.e, '*') and starts_with(lower(d.name), left(el.e, length(el.e) - 1)))
    or (not ends_with(el.e, '*') and lower(d.name) = el.e)
  where el.e <> ''),
names as (select repository_name, id, list_sort(list(name)) as db_names from resolved group by all)
select k.repository_name, k.id, k.policy_name, k.is_enabled, k.databases, k.tables, k.table_type, n.db_names,
       k.n_items
from kept k join names n using (repository_name, id)
"""

CHANGE_CLASSIFY_SQL = r"""
with d as (select distinct on (seq, op) * from policy_changes)
select seq, op, version, repository_name, id,
  case when op = 1 then 'delete' when op = 2 then 'insert' when op in (3, 4) then 'update' end as kind,
  coalesce(lower(trim(status)) in ('enabled', 'true'), false) as enabled,
  coalesce(resources, paths) as resource
from d where lower(trim(service_type)) = 'hive'
"""

RESOURCE_LIST_EXPLODE_SQL = r"""
with d as (select distinct on (seq, op) seq, op, coalesce(resources, paths) as r from policy_changes),
a as (select seq, op, case when starts_with(r, 'path=') then substr(r, 6) else r end as r from d where r is not null),
b as (select seq, op, case when starts_with(r, '[') then substr(r, 2) else r end as r from a),
c as (select seq, op, case when ends_with(r, ']') then left(r, length(r) - 1) else r end as r from b),
e as (select seq, op, unnest(string_split(r, ',')) as x, unnest(range(len(string_split(r, ',')))) as k from c),
t as (select seq, op, k, trim(x) as x from e),
q as (select seq, op, k,
        case when length(x) >= 2 and left(x, 1) in (chr(39), '"') and right(x, 1) = left(x, 1)
             then substr(x, 2, length(x) - 2) else x end as path
      from t)
select seq, op, (row_number() over (partition by seq, op order by k) - 1)::int as pos, path
from q where path <> ''
"""

UPDATE_NET_IMAGE_SQL = r"""
with d as (
  select distinct on (seq, op) seq, op, version, repository_name, id, perm_map_list,
    coalesce(lower(trim(status)) in ('enabled', 'true'), false) as enabled,
    coalesce(resources, paths) as resource
  from policy_changes where version > 1000 and lower(trim(service_type)) = 'hive'),
f as (
  select d.*, case when op = 3 and perm_map_list is null
                   then (select any_value(d4.perm_map_list) from d d4 where d4.seq = d.seq and d4.op = 4)
                   else perm_map_list end as pml
  from d),
r as (
  select *, row_number() over (partition by repository_name, id order by version, seq, op) as first_rank,
    row_number() over (partition by repository_name, id order by version desc, seq desc, op desc) as last_rank
  from f),
g as (select distinct repository_name, id from f),
fb as (select * from r where first_rank = 1 and op in (1, 3)),
la as (select * from r where last_rank = 1 and op in (2, 4))
select g.repository_name, g.id,
  case when fb.op is not null and la.op is not null then 'update' when la.op is not null then 'insert'
       when fb.op is not null then 'delete' else 'none' end as kind,
  fb.enabled as before_enabled, la.enabled as after_enabled,
  fb.pml as before_perm_map_list, la.pml as after_perm_map_list,
  fb.resource as before_resource, la.resource as after_resource
from g
left join fb on fb.repository_name is not distinct from g.repository_name and fb.id is not distinct from g.id
left join la on la.repository_name is not distinct from g.repository_name and la.id is not distinct from g.id
"""

CHANGE_RANGE_READ_SQL = r"""
select distinct version, seq, op, repository_name, id from policy_changes
where version > 1000 and version <= (select max(version) from policy_changes)
"""

RUN_METRICS_SQL = r"""
with d as (select distinct on (seq, op) * from policy_changes)
select version, count(*) as images, count(distinct (repository_name, id)) as policies,
  count(*) filter (where op = 2) as inserts, count(*) filter (where op = 1) as deletes,
  count(distinct seq) filter (where op in (3, 4)) as updates,
  min(captured_at) as first_captured, max(captured_at) as last_captured
from d group by version
"""

TRANSACTION_CLASSIFY_SQL = r"""
select txn_id,
  case when storage_url is null or trim(coalesce(acentry, '')) = '' then 'Ignored' else 'Validate' end as status,
  case when storage_url is null then 'null_path'
       when trim(coalesce(acentry, '')) = '' and all_principals_excluded = 'Y' then 'all_excluded'
       when trim(coalesce(acentry, '')) = '' then 'none_resolved'
       when trim(coalesce(principals_excluded, '')) <> '' then 'some_excluded' end as reason
from txn_ledger
"""

DUPLICATE_TRANSACTIONS_SQL = r"""
with v as (select * from txn_ledger where trans_status = 'Validate' and storage_url is not null),
k as (select storage_url, trans_mode, acentry, min(txn_id) as kept_txn_id from v group by all)
select v.txn_id, 'Duplicate' as new_status, k.kept_txn_id
from v join k using (storage_url, trans_mode, acentry) where v.txn_id <> k.kept_txn_id
"""

TRANSACTION_STATUS_SUMMARY_SQL = r"""
select run_id, trans_status, count(*) as txns, count(distinct (repository_name, policy_id)) as policies,
  coalesce(sum(acl_count), 0) as files, min(date_entered) as first_entered, max(date_entered) as last_entered,
  max(last_updated) as last_update
from txn_ledger group by all
"""

METASTORE_COPY_SQL = r"""
select t.tbl_id, t.db_id, d.name as db_name, d.db_location_uri, t.tbl_name, t.tbl_type, s.location
from hive_tbls t join hive_dbs d on t.db_id = d.db_id left join hive_sds s on t.sd_id = s.sd_id
"""

CATALOG_TABLE_SEARCH_SQL = r"""
select d.name as db_name, t.tbl_name, t.tbl_type
from hive_tbls t join hive_dbs d on t.db_id = d.db_id where contains(lower(t.tbl_name), 'dim')
"""

ACL_EXPLODE_SQL = r"""
with e as (select url, trim(x) as entry from lake_objects, unnest(string_split(acl, ',')) as t(x)
           where acl is not null),
p as (select url, string_split(entry, ':') as parts from e),
n as (select url, parts[1] as principal_type, parts[2] as oid, parts[3] as perm from p
      where len(parts) = 3 and parts[1] in ('user', 'group') and parts[2] <> '')
select distinct url, principal_type, oid, l as letter
from n, unnest(['r', 'w', 'x']) as t(l) where contains(perm, l)
"""

ORPHAN_ACL_ENTRIES_SQL = r"""
with e as (select url, trim(x) as entry from lake_objects, unnest(string_split(acl, ',')) as t(x)
           where acl is not null),
p as (select url, string_split(entry, ':') as parts from e),
n as (select url,
        case when parts[1] = 'default' then 'default' else 'access' end as scope,
        case when parts[1] = 'default' then list_slice(parts, 2, len(parts)) else parts end as q
      from p)
select url, scope, q[1] as principal_type, q[2] as oid, max(q[3]) as rwx
from n
where len(q) = 3 and q[1] in ('user', 'group') and q[2] <> ''
  and q[2] not in (select oid from directory_entries)
group by all
"""

DEAD_LETTER_REPROCESS_SQL = r"""
with d as (select distinct on (event_id) * from txn_events where kind = 'dead_letter'),
ids as (select event_id, try_cast(json_extract(try_cast(message as json), '$.id') as varchar) as raw from d),
ok as (select event_id, cast(raw as bigint) as txn_id from ids where regexp_matches(raw, '^-?[0-9]+$')),
c as (select txn_id, count(distinct event_id) as messages from ok group by all)
select l.txn_id, 'Poisoned' as trans_status,
  coalesce(l.trans_reason, '') || 'Recovered from poison queue. Awaiting retry...' as trans_reason,
  l.continuation_token, c.messages
from txn_ledger l join c using (txn_id)
"""

# Shared steps: live staging, hive filter and exclusions, database resolution, table
# scope with lake URLs, grants, exclusion rules, directory lookup and letter masks.
POLICY_STEPS = r"""
live as (select source_id from policy_sources where lower(trim(status)) = 'live'),
latest as (select source_id, max(polled_at) as polled_at from policy_pages
           where source_id in (select source_id from live) group by source_id),
staged as (
  select distinct on (p.poll_id, p.repository_name, p.id) p.*
  from policy_pages p join latest l on p.source_id = l.source_id and p.polled_at = l.polled_at),
kept as (
  select repository_name, id, is_enabled, trim(databases) as databases, trim(tables) as tables,
         trim(table_type) as table_type, perm_map_list
  from staged
  where lower(trim(repository_type)) = 'hive' and tables is not null and databases is not null
    and trim(databases) <> ''
    and trim(policy_name) not in (select trim(identifier) from exclusion_rules where upper(trim(type)) = 'P')
    and lower(trim(databases)) <> 'information_schema'),
elems as (
  select repository_name, id, lower(trim(e)) as e from kept, unnest(string_split(databases, ',')) as t(e)),
pdb as (
  select distinct el.repository_name, el.id, d.db_id, d.name as db_name, d.db_location_uri
  from elems el join hive_dbs d on
    (el.e = '*') or (el.e <> '*' and ends_with(el.e, '*') and starts_with(lower(d.name), left(el.e, length(el.e) - 1)))
    or (not ends_with(el.e, '*') and lower(d.name) = el.e)
  where el.e <> ''),
pol as (
  select k.*, string_split(k.tables, ',') as tl,
         case when k.table_type = 'Exclusion' then 'Exclusion' else 'Inclusion' end as mode
  from kept k where exists (select 1 from pdb where pdb.repository_name = k.repository_name and pdb.id = k.id)),
tabs as (select t.db_id, t.tbl_name, s.location from hive_tbls t left join hive_sds s on t.sd_id = s.sd_id),
target_locs as (
  select p.repository_name, p.id, pdb.db_location_uri as location, 'database' as level
  from pol p join pdb using (repository_name, id)
  where trim(p.tl[1]) = '*' and p.mode = 'Inclusion'
  union all
  select p.repository_name, p.id, tb.location, 'table'
  from pol p join pdb using (repository_name, id) join tabs tb on tb.db_id = pdb.db_id
  where trim(p.tl[1]) <> '*' and p.mode = 'Inclusion'
    and list_contains(list_transform(p.tl, lambda x: trim(x)), tb.tbl_name)
  union all
  select p.repository_name, p.id, tb.location, 'table'
  from pol p join pdb using (repository_name, id) join tabs tb on tb.db_id = pdb.db_id
  where trim(p.tl[1]) <> '*' and p.mode = 'Exclusion'
    and not list_contains(list_transform(p.tl, lambda x: trim(x)), tb.tbl_name)),
rw as (select location, regexp_replace(location, '/+$', '') as l
       from (select distinct location from target_locs where location is not null)),
urls as (
  select location,
    case
      when regexp_matches(l, '^abfss?://[^@/]+@[^/]+(/.*)?$') then
        'https://' || regexp_extract(l, '^abfss?://([^@/]+)@([^/]+)(/.*)?$', 2) || '/'
        || regexp_extract(l, '^abfss?://([^@/]+)@([^/]+)(/.*)?$', 1)
        || regexp_extract(l, '^abfss?://([^@/]+)@([^/]+)(/.*)?$', 3)
      when starts_with(l, 'hdfs://') and strpos(l, '/warehouse') > 0 then
        'https://lake01.dfs.core.example/warehouse' || substr(l, strpos(l, '/warehouse') + 10)
    end as url
  from rw),
scope as (select t.repository_name, t.id, u.url, min(t.level) as level
          from target_locs t join urls u using (location) where u.url is not null group by all),
items as (
  select k.repository_name, k.id, i.it from kept k, unnest(k.perm_map_list) as i(it) where k.is_enabled),
pairs as (
  select repository_name, id, 'user' as principal_type, trim(u) as principal, lower(trim(a)) as access
  from items, unnest(it.user_list) as x(u), unnest(it.perm_list) as y(a)
  union all
  select repository_name, id, 'group', trim(g), lower(trim(a))
  from items, unnest(it.group_list) as x(g), unnest(it.perm_list) as y(a)),
grants as (
  select distinct p.repository_name, p.id, s.url, p.principal_type, p.principal, p.access
  from pairs p join scope s using (repository_name, id)
  where p.principal is not null and p.principal <> '' and p.access is not null and p.access <> ''),
excl as (select distinct case when upper(trim(type)) = 'U' then 'user' else 'group' end as principal_type,
                lower(trim(identifier)) as lname
         from exclusion_rules where upper(trim(type)) in ('U', 'G')),
dkeys as (
  select principal_type, lower(trim(name)) as k, oid from directory_entries where principal_type in ('user', 'group')
  union
  select principal_type, lower(split_part(trim(name), '@', 1)), oid from directory_entries
  where principal_type = 'user'),
lookup as (select principal_type, k, min(oid) as oid from dkeys group by all),
masks as (
  select lower(trim(access_name)) as access,
         bit_or(case lower(trim(acl_letter)) when 'r' then 4 when 'w' then 2 when 'x' then 1 else 0 end) as mask
  from perm_rules group by all),
kept_grants as (
  select g.* from grants g
  where not exists (select 1 from excl e where e.principal_type = g.principal_type and e.lname = lower(g.principal))),
rg as (
  select g.repository_name, g.id, g.url, g.principal_type, lk.oid, coalesce(m.mask, 0) as mask
  from kept_grants g
  join lookup lk on lk.principal_type = g.principal_type and lk.k = lower(g.principal)
  left join masks m on m.access = g.access),
names as (select oid, min(trim(name)) as principal from directory_entries group by oid),
ledger_targets as (
  select distinct l.storage_url as url, string_split(trim(x), ':')[1] as principal_type,
         string_split(trim(x), ':')[2] as oid
  from txn_ledger l, unnest(string_split(l.acentry, ',')) as t(x)
  where l.trans_status = 'Validate' and l.trans_mode = 'modify' and l.storage_url is not null
    and len(string_split(trim(x), ':')) in (2, 3) and string_split(trim(x), ':')[1] in ('user', 'group')
    and string_split(trim(x), ':')[2] <> '')
"""

RWX = r"""(case when {m} & 4 > 0 then 'r' else '-' end) || (case when {m} & 2 > 0 then 'w' else '-' end)
  || (case when {m} & 1 > 0 then 'x' else '-' end)"""


def _with(steps: str, body: str) -> str:
    return "with " + steps.strip() + "\n" + body


EFFECTIVE_ACCESS_SQL = _with(POLICY_STEPS, r""",
targets as (select distinct url, principal_type, oid from rg),
agg as (
  select t.url, t.principal_type, t.oid, bit_or(r.mask) as mask, min(r.id) as min_policy_id
  from targets t join rg r on r.principal_type = t.principal_type and r.oid = t.oid
   and (r.url = t.url or starts_with(t.url, r.url || '/'))
  group by all)
select a.url, a.principal_type, n.principal, a.oid, """ + RWX.format(m="a.mask") + r""" as rwx, a.min_policy_id
from agg a left join names n using (oid)
""")

GRANT_SNAPSHOT_SQL = _with(POLICY_STEPS, "select repository_name, id, url, principal_type, principal, access from grants")

TABLE_SCOPE_EXPAND_SQL = _with(POLICY_STEPS, "select repository_name, id, url, level from scope")

TABLE_LOCATION_LOOKUP_SQL = _with(POLICY_STEPS, r"""
select p.repository_name, p.id, pdb.db_name, t.tbl_name, s.location
from pol p join pdb using (repository_name, id) join hive_tbls t on t.db_id = pdb.db_id
left join hive_sds s on s.sd_id = t.sd_id
where p.tables <> '*'
""")

PRINCIPAL_RESOLVE_SQL = _with(POLICY_STEPS, r""",
nm as (select distinct principal_type, principal from kept_grants)
select nm.principal_type, nm.principal, lk.oid
from nm left join lookup lk on lk.principal_type = nm.principal_type and lk.k = lower(nm.principal)
""")

UNRESOLVED_PRINCIPALS_SQL = _with(POLICY_STEPS, r""",
nm as (select distinct principal_type, principal from kept_grants),
miss as (select nm.* from nm where not exists (
  select 1 from lookup lk where lk.principal_type = nm.principal_type and lk.k = lower(nm.principal)))
select m.principal_type, m.principal, count(distinct (g.repository_name, g.id)) as n_policies
from miss m join grants g using (principal_type, principal) group by all
""")

PERMISSION_FOLD_SQL = _with(POLICY_STEPS, r""",
all_items as (
  select repository_name, id, generate_subscripts(perm_map_list, 1) - 1 as item, unnest(perm_map_list) as it
  from kept where exists (select 1 from pdb where pdb.repository_name = kept.repository_name and pdb.id = kept.id)),
acc as (select repository_name, id, item, lower(trim(a)) as access
        from all_items, unnest(it.perm_list) as t(a) where a is not null and trim(a) <> ''),
folded as (select a.repository_name, a.id, a.item, bit_or(coalesce(m.mask, 0)) as mask
           from acc a left join masks m using (access) group by all)
select i.repository_name, i.id, i.item, """ + RWX.format(m="coalesce(f.mask, 0)") + r""" as rwx
from all_items i left join folded f using (repository_name, id, item)
""")

RULE_OF_MAXIMUM_SQL = _with(POLICY_STEPS, r""",
agg as (
  select t.url, t.principal_type, t.oid, bit_or(r.mask) as mask, min(r.id) as min_policy_id
  from ledger_targets t join rg r on r.principal_type = t.principal_type and r.oid = t.oid
   and (r.url = t.url or starts_with(t.url, r.url || '/'))
  group by all)
select t.url, t.principal_type, t.oid, """ + RWX.format(m="coalesce(a.mask, 0)") + r""" as rwx, a.min_policy_id
from ledger_targets t left join agg a using (url, principal_type, oid)
""")

POLICY_CONFLICT_DETECT_SQL = _with(POLICY_STEPS, r"""
select t.url, t.principal_type, t.oid, count(distinct (r.repository_name, r.id)) as n_policies
from ledger_targets t join rg r on r.principal_type = t.principal_type and r.oid = t.oid
 and (r.url = t.url or starts_with(t.url, r.url || '/'))
group by all having count(distinct (r.repository_name, r.id)) > 1
""")

AUDIT_STEPS = POLICY_STEPS.rstrip() + r""",
targets as (select distinct url, principal_type, oid from rg),
agg as (
  select t.url, t.principal_type, t.oid, bit_or(r.mask) as mask
  from targets t join rg r on r.principal_type = t.principal_type and r.oid = t.oid
   and (r.url = t.url or starts_with(t.url, r.url || '/'))
  group by all),
expected as (select a.url, a.principal_type, a.oid, l as letter
             from agg a, unnest(['r', 'w', 'x']) as t(l)
             where (l = 'r' and a.mask & 4 > 0) or (l = 'w' and a.mask & 2 > 0) or (l = 'x' and a.mask & 1 > 0)),
read_urls as (select url, acl from lake_objects where acl is not null and url in (select url from agg)),
act_entries as (select r.url, string_split(trim(x), ':') as parts from read_urls r, unnest(string_split(r.acl, ',')) as t(x)),
actual as (select distinct url, parts[1] as principal_type, parts[2] as oid, l as letter
           from act_entries, unnest(['r', 'w', 'x']) as t(l)
           where len(parts) = 3 and parts[1] in ('user', 'group') and parts[2] <> '' and contains(parts[3], l)),
missing as (select e.* from expected e where e.url in (select url from read_urls)
            and not exists (select 1 from actual a where a.url = e.url and a.principal_type = e.principal_type
                            and a.oid = e.oid and a.letter = e.letter)),
unexpected as (select a.* from actual a where a.oid in (select oid from directory_entries)
               and not exists (select 1 from expected e where a.url = e.url and a.principal_type = e.principal_type
                               and a.oid = e.oid and a.letter = e.letter))
"""

ACL_AUDIT_SQL = _with(AUDIT_STEPS, r"""
select f.url, f.principal_type, f.oid, n.principal, f.letter, f.inconsistency from (
  select *, 'Missing permissions not assigned' as inconsistency from missing
  union all
  select *, 'Unexpected permissions assigned' from unexpected) f left join names n using (oid)
""")

RECON_MISSING_SQL = _with(AUDIT_STEPS, "select url, principal_type, oid, letter from missing")

RECON_UNEXPECTED_SQL = _with(AUDIT_STEPS, "select url, principal_type, oid, letter from unexpected")

GRANTED_PATH_ACLS_SQL = _with(POLICY_STEPS, r"""
select o.url, o.acl from lake_objects o where o.url in (select url from grants where url <> '')
""")

DATABASE_WILDCARD_EXPAND_SQL = _with(POLICY_STEPS, r""",
hs as (select * from staged where lower(trim(repository_type)) = 'hive' and tables is not null
       and databases is not null and trim(databases) <> ''),
el as (select repository_name, id, lower(trim(e)) as e from hs, unnest(string_split(databases, ',')) as t(e)
       where trim(e) <> ''),
x as (
  select el.repository_name, el.id, lower(d.name) as db_name, true as known
  from el join hive_dbs d on (el.e = '*')
    or (el.e <> '*' and ends_with(el.e, '*') and starts_with(lower(d.name), left(el.e, length(el.e) - 1)))
  union all
  select el.repository_name, el.id, el.e, el.e in (select lower(name) from hive_dbs)
  from el where not ends_with(el.e, '*'))
select repository_name, id, db_name, bool_or(known) as known from x group by all
""")

DATABASE_LOCATION_LOOKUP_SQL = DATABASE_WILDCARD_EXPAND_SQL.replace(
    "select repository_name, id, db_name, bool_or(known) as known from x group by all", r""",
w as (select repository_name, id, db_name, bool_or(known) as known from x group by all)
select w.repository_name, w.id,
  coalesce(list_sort(list(w.db_name) filter (where w.known)), []) as db_names,
  coalesce(list_sort(list(d.db_location_uri) filter (where w.known)), []) as paths,
  coalesce(list_sort(list(w.db_name) filter (where not w.known)), []) as unknown
from w left join hive_dbs d on lower(d.name) = w.db_name
group by all
""").replace("x as (", "x as (", 1)

STORAGE_URL_SPLIT_SQL = r"""
select url, regexp_extract(url, '^https://([^/]*)/([^/]*)(/(.*))?$', 1) as host,
  split_part(regexp_extract(url, '^https://([^/]*)/([^/]*)(/(.*))?$', 1), '.', 1) as account,
  regexp_extract(url, '^https://([^/]*)/([^/]*)(/(.*))?$', 2) as container,
  regexp_extract(url, '^https://([^/]*)/([^/]*)(/(.*))?$', 4) as directory
from lake_objects
"""

INFLIGHT_ABORT_SQL = r"""
with e as (
  select distinct l.txn_id, l.repository_name, l.policy_id, l.trans_type, l.trans_status,
         string_split(trim(x), ':')[2] as oid
  from txn_ledger l, unnest(string_split(l.acentry, ',')) as t(x)
  where l.trans_status in ('Pending', 'Queued', 'De-queued', 'InProgress', 'Validate')
    and len(string_split(trim(x), ':')) in (2, 3) and string_split(trim(x), ':')[1] in ('user', 'group')
    and string_split(trim(x), ':')[2] <> ''),
pairs(a, b, r) as (values (1, 2, false), (1, 4, false), (3, 4, false), (1, 5, true), (6, 5, true), (10, 9, true),
                          (8, 7, true)),
hits as (
  select a.txn_id, b.txn_id as b_txn, p.r
  from e a join e b on a.repository_name = b.repository_name and a.policy_id = b.policy_id and a.oid = b.oid
   and b.txn_id > a.txn_id
  join pairs p on p.a = a.trans_type and p.b = b.trans_type
  where a.trans_status in ('Pending', 'Queued', 'De-queued', 'InProgress') and b.trans_status = 'Validate')
select txn_id, 'Abort' as new_status, min(b_txn) as aborted_by, bool_or(r) as resync from hits group by all
"""

ACL_APPLY_COUNTERS_SQL = r"""
with items as (select txn_id, storage_url, trans_action = 'setAccessControlRecursive' as rec from txn_ledger
               where trans_status in ('Pending', 'Queued', 'De-queued', 'InProgress') and storage_url is not null
                 and trim(coalesce(acentry, '')) <> '')
select i.txn_id, count(o.url) filter (where o.is_dir) as dirs, count(o.url) filter (where not o.is_dir) as files,
  count(o.url) filter (where o.acl is null) as failures
from items i left join lake_objects o on o.url = i.storage_url or (i.rec and starts_with(o.url, i.storage_url || '/'))
group by i.txn_id
"""

# Lake https URL of a metastore location ``l`` with its trailing slashes removed.
LAKE_URL_OF_L = r"""
    case
      when regexp_matches(l, '^abfss?://[^@/]+@[^/]+(/.*)?$') then
        'https://' || regexp_extract(l, '^abfss?://([^@/]+)@([^/]+)(/.*)?$', 2) || '/'
        || regexp_extract(l, '^abfss?://([^@/]+)@([^/]+)(/.*)?$', 1)
        || regexp_extract(l, '^abfss?://([^@/]+)@([^/]+)(/.*)?$', 3)
      when starts_with(l, 'hdfs://') and strpos(l, '/warehouse') > 0 then
        'https://lake01.dfs.core.example/warehouse' || substr(l, strpos(l, '/warehouse') + 10)
    end"""

POLICY_EXCLUSION_FILTER_SQL = r"""
with live as (select source_id from policy_sources where lower(trim(status)) = 'live'),
latest as (select source_id, max(polled_at) as polled_at from policy_pages
           where source_id in (select source_id from live) group by source_id),
staged as (
  select distinct on (p.poll_id, p.repository_name, p.id) p.*
  from policy_pages p join latest l on p.source_id = l.source_id and p.polled_at = l.polled_at),
hive as (
  select repository_name, id,
    case when trim(policy_name) = '' or lower(trim(policy_name)) = 'nan' then null else trim(policy_name) end as name,
    trim(databases) as databases
  from staged
  where lower(trim(repository_type)) = 'hive' and tables is not null and databases is not null
    and trim(databases) <> ''),
elems as (
  select repository_name, id, lower(trim(e)) as e from hive, unnest(string_split(databases, ',')) as t(e)),
resolved as (
  select distinct el.repository_name, el.id
  from elems el join hive_dbs d on
    (el.e = '*') or (el.e <> '*' and ends_with(el.e, '*') and starts_with(lower(d.name), left(el.e, length(el.e) - 1)))
    or (not ends_with(el.e, '*') and lower(d.name) = el.e)
  where el.e <> '')
select h.repository_name, h.id, h.name,
  case
    when lower(h.databases) = 'information_schema' then 'information_schema'
    when h.name in (select trim(identifier) from exclusion_rules where upper(trim(type)) = 'P') then 'excluded_name'
    when not exists (select 1 from resolved r where r.repository_name = h.repository_name and r.id = h.id)
      then 'no_paths'
  end as dropped_by
from hive h
"""

PRINCIPAL_EXCLUSION_SQL = _with(POLICY_STEPS, r""",
its as (select p.repository_name, p.id, i as item, p.perm_map_list[i + 1] as it
        from pol p, range(coalesce(len(p.perm_map_list), 0)) as r(i)),
nm as (
  select repository_name, id, item, 'user' as t, trim(u) as n from its, unnest(it.user_list) as x(u)
  union all
  select repository_name, id, item, 'group', trim(g) from its, unnest(it.group_list) as x(g)),
flag as (
  select n.*, exists (select 1 from exclusion_rules e
                      where upper(trim(e.type)) = case n.t when 'user' then 'U' else 'G' end
                        and lower(trim(e.identifier)) = lower(n.n)) as ex
  from nm n where n.n is not null and n.n <> '')
select i.repository_name, i.id, i.item,
  coalesce(list_sort(list(distinct f.n) filter (where f.t = 'user' and not f.ex)), []) as users,
  coalesce(list_sort(list(distinct f.n) filter (where f.t = 'group' and not f.ex)), []) as groups,
  coalesce(list_sort(list(distinct f.n) filter (where f.ex)), []) as excluded,
  count(f.n) > 0 and count(f.n) filter (where not f.ex) = 0 as all_excluded
from its i left join flag f using (repository_name, id, item)
group by i.repository_name, i.id, i.item
""")

CATALOG_PARTITION_KEYS_SQL = r"""
with locs as (
  select d.name as db_name, t.tbl_name, s.location
  from hive_tbls t join hive_dbs d on t.db_id = d.db_id join hive_sds s on t.sd_id = s.sd_id
  where s.location is not null),
rw as (select distinct location, regexp_replace(location, '/+$', '') as l from locs),
urls as (select location, """ + LAKE_URL_OF_L + r""" as url from rw),
u as (select db_name, tbl_name, url from locs join urls using (location) where url is not null),
f as (select u.db_name, u.tbl_name, substr(o.url, length(u.url) + 2) as rest
      from u join lake_objects o on starts_with(o.url, u.url || '/') and o.is_dir = false),
specs as (
  select db_name, tbl_name,
    case when strpos(rest, '/') > 0 then left(rest, length(rest) - strpos(reverse(rest), '/')) else '' end as spec
  from f),
kept as (select * from specs
         where spec <> '' and not list_contains(list_transform(string_split(spec, '/'), lambda s: strpos(s, '=') > 0), false)),
firsts as (select db_name, tbl_name, min(spec) as first_spec from kept group by all)
select db_name, tbl_name, first_spec,
  list_transform(string_split(first_spec, '/'), lambda s: split_part(s, '=', 1)) as keys
from firsts
"""

AUDIT_SUMMARY_BY_DATABASE_SQL = _with(AUDIT_STEPS, r""",
findings as (
  select *, 'Missing permissions not assigned' as inconsistency from missing
  union all
  select *, 'Unexpected permissions assigned' from unexpected),
dbl as (select distinct name as db_name, regexp_replace(db_location_uri, '/+$', '') as l
        from hive_dbs where db_location_uri is not null),
dbu as (select db_name, """ + LAKE_URL_OF_L + r""" as url from dbl),
hits as (select distinct d.db_name, f.*
         from findings f join dbu d on d.url is not null and (f.url = d.url or starts_with(f.url, d.url || '/')))
select db_name, inconsistency, count(*) as findings, count(distinct (principal_type, oid)) as principals,
       count(distinct url) as paths
from hits group by all
""")

PERM_MAP_EXPLODE_SQL = r"""
with d as (select distinct seq, op, replace(perm_map_list, '''', '"') as j
           from policy_changes where perm_map_list is not null),
p as (select seq, op, from_json(j, '[{"userList": ["VARCHAR"], "groupList": ["VARCHAR"], "permList": ["VARCHAR"]}]') as a
      from d where json_valid(j) and json_type(j) = 'ARRAY'),
its as (select seq, op, i as item, a[i + 1] as it from p, range(len(a)) as r(i)),
pr as (
  select seq, op, item, 'user' as principal_type, u as principal, it.permList as pl from its, unnest(it.userList) as x(u)
  union all
  select seq, op, item, 'group', g, it.permList from its, unnest(it.groupList) as x(g))
select distinct seq, op, item, principal_type, principal, acc as access
from pr, unnest(pl) as y(acc) where principal is not null and acc is not null
"""


ACE_BUILD_SQL = _with(POLICY_STEPS, r""",
all_items as (
  select repository_name, id, generate_subscripts(perm_map_list, 1) - 1 as item, unnest(perm_map_list) as it
  from kept where exists (select 1 from pdb where pdb.repository_name = kept.repository_name and pdb.id = kept.id)),
acc as (select repository_name, id, item, lower(trim(a)) as access
        from all_items, unnest(it.perm_list) as t(a) where a is not null and trim(a) <> ''),
folded as (select a.repository_name, a.id, a.item, bit_or(coalesce(m.mask, 0)) as mask
           from acc a left join masks m using (access) group by all),
fold as (select i.repository_name, i.id, i.item, """ + RWX.format(m="coalesce(f.mask, 0)") + r""" as rwx
         from all_items i left join folded f using (repository_name, id, item)),
nm as (
  select repository_name, id, item, 'user' as t, trim(u) as n from all_items, unnest(it.user_list) as x(u)
  union all
  select repository_name, id, item, 'group', trim(g) from all_items, unnest(it.group_list) as x(g)),
res as (
  select distinct n.repository_name, n.id, n.item, n.t, lk.oid
  from nm n join lookup lk on lk.principal_type = n.t and lk.k = lower(n.n)
  where n.n is not null and n.n <> ''
    and not exists (select 1 from excl e where e.principal_type = n.t and e.lname = lower(n.n)))
select f.repository_name, f.id, f.item,
  coalesce(string_agg(r.t || ':' || r.oid || ':' || f.rwx || ',default:' || r.t || ':' || r.oid || ':' || f.rwx, ','
                      order by case r.t when 'user' then 0 else 1 end, r.oid), '') as acentry_modify,
  coalesce(string_agg(r.t || ':' || r.oid || ',default:' || r.t || ':' || r.oid, ','
                      order by case r.t when 'user' then 0 else 1 end, r.oid), '') as acentry_remove
from fold f left join res r using (repository_name, id, item)
group by f.repository_name, f.id, f.item, f.rwx
""")

EXACT_PATH_CONFLICTS_SQL = _with(POLICY_STEPS, r""",
ents as (
  select l.txn_id, l.repository_name, l.policy_id, l.storage_url, string_split(trim(x), ':') as parts
  from txn_ledger l, unnest(string_split(l.acentry, ',')) as t(x) where l.trans_status = 'Validate'),
users as (
  select distinct txn_id, repository_name, policy_id, storage_url, parts[2] as oid from ents
  where len(parts) in (2, 3) and parts[1] = 'user' and parts[2] <> '')
select u.txn_id, u.oid, max(r.id) as other_policy_id
from users u join rg r on r.principal_type = 'user' and r.oid = u.oid and r.url = u.storage_url
 and not (r.repository_name = u.repository_name and r.id = u.policy_id)
group by u.txn_id, u.oid
""")


TXN_NEW_POLICY_SQL = r"""
with d as (
  select distinct on (seq, op) seq, op, version, repository_name, id, perm_map_list, db_names, tables, table_type,
    coalesce(lower(trim(status)) in ('enabled', 'true'), false) as enabled
  from policy_changes where version > 1000 and lower(trim(service_type)) = 'hive'),
r as (
  select *, row_number() over (partition by repository_name, id order by version, seq, op) as first_rank,
    row_number() over (partition by repository_name, id order by version desc, seq desc, op desc) as last_rank
  from d),
ins as (
  select la.* from r la
  where la.last_rank = 1 and la.op in (2, 4) and la.enabled
    and not exists (select 1 from r fb where fb.first_rank = 1 and fb.op in (1, 3)
                    and fb.repository_name is not distinct from la.repository_name and fb.id is not distinct from la.id)),
a1 as (select *, case when starts_with(db_names, 'path=') then substr(db_names, 6) else db_names end as s from ins),
a2 as (select * replace (case when starts_with(s, '[') then substr(s, 2) else s end as s) from a1),
a3 as (select * replace (case when ends_with(s, ']') then left(s, length(s) - 1) else s end as s) from a2),
dn as (select repository_name, id, trim(x) as x, tables, table_type from a3, unnest(string_split(s, ',')) as t(x)
       where s is not null),
dn2 as (
  select distinct repository_name, id,
    lower(case when length(x) >= 2 and left(x, 1) in (chr(39), '"') and right(x, 1) = left(x, 1)
               then substr(x, 2, length(x) - 2) else x end) as db_name,
    list_transform(string_split(trim(tables), ','), lambda y: trim(y)) as tl,
    case when trim(table_type) = 'Exclusion' then 'Exclusion' else 'Inclusion' end as mode
  from dn),
req as (select *, coalesce(tl[1] = '*', false) as wildcard from dn2 where db_name <> ''),
dbs as (select db_id, lower(name) as db_name, db_location_uri from hive_dbs),
tabs as (select d.db_name, t.tbl_name, s.location
         from hive_tbls t left join hive_sds s on t.sd_id = s.sd_id join dbs d on t.db_id = d.db_id),
locs as (
  select q.repository_name, q.id, d.db_location_uri as location
  from req q join dbs d using (db_name) where q.wildcard and q.mode = 'Inclusion'
  union all
  select q.repository_name, q.id, tb.location
  from req q join tabs tb using (db_name)
  where not q.wildcard and q.mode = 'Inclusion' and list_contains(q.tl, tb.tbl_name)
  union all
  select q.repository_name, q.id, tb.location
  from req q join tabs tb using (db_name)
  where not q.wildcard and q.mode = 'Exclusion' and q.tl is not null and not list_contains(q.tl, tb.tbl_name)),
rw as (select location, regexp_replace(location, '/+$', '') as l
       from (select distinct location from locs where location is not null)),
urls as (select location, """ + LAKE_URL_OF_L + r""" as url from rw),
targets as (select distinct l.repository_name, l.id, u.url from locs l join urls u using (location) where u.url is not null),
pj as (select repository_name, id, replace(perm_map_list, '''', '"') as j from ins where perm_map_list is not null),
pn as (select repository_name, id,
         case when json_valid(j) and json_type(j) = 'ARRAY' then json_array_length(j)::bigint end as n from pj),
items as (select repository_name, id, i as item from pn, range(n) as r(i) where n is not null)
select distinct i.repository_name, i.id, i.item::int as item, t.url, 1 as trans_type, 'modify' as trans_mode,
  'setAccessControlRecursive' as trans_action
from items i join targets t on t.repository_name is not distinct from i.repository_name and t.id is not distinct from i.id
"""

# One row per policy per poll; repeated page rows count once.
POLICY_PAGE_FLATTEN_SQL = r"""
with d as (select distinct on (poll_id, repository_name, id) * from policy_pages)
select poll_id, repository_name, id, policy_name, repository_type, databases, tables, table_type, is_enabled,
  is_recursive, coalesce(len(perm_map_list), 0)::int as n_items,
  coalesce(list_sum(list_transform(perm_map_list, lambda it: coalesce(len(it.user_list), 0))), 0)::int as n_users,
  coalesce(list_sum(list_transform(perm_map_list, lambda it: coalesce(len(it.group_list), 0))), 0)::int as n_groups,
  coalesce(list_sort(list_distinct(flatten(list_transform(perm_map_list, lambda it: coalesce(it.perm_list, []))))), [])
    as perms
from d
"""

# The merge of the latest poll against each live source's previous poll.
POLICY_MERGE_SQL = r"""
with live as (select source_id from policy_sources where lower(trim(status)) = 'live'),
ranked as (select source_id, polled_at, dense_rank() over (partition by source_id order by polled_at desc) as k
           from (select distinct source_id, polled_at from policy_pages
                 where source_id in (select source_id from live))),
side as (
  select 'new' as side, p.* from policy_pages p join ranked r on r.source_id = p.source_id and r.polled_at = p.polled_at
  where r.k = 1
  union all
  select 'old', p.* from policy_pages p join ranked r on r.source_id = p.source_id and r.polled_at = p.polled_at
  where r.k = 2),
staged as (select distinct on (side, poll_id, repository_name, id) * from side),
kept as (
  select * from staged
  where lower(trim(repository_type)) = 'hive' and tables is not null and databases is not null
    and trim(databases) <> ''
    and trim(policy_name) not in (select trim(identifier) from exclusion_rules where upper(trim(type)) = 'P')
    and lower(trim(databases)) <> 'information_schema'),
elems as (
  select side, repository_name, id, lower(trim(e)) as e from kept, unnest(string_split(trim(databases), ',')) as t(e)),
resolved as (
  select distinct el.side, el.repository_name, el.id
  from elems el join hive_dbs d on
    (el.e = '*') or (el.e <> '*' and ends_with(el.e, '*') and starts_with(lower(d.name), left(el.e, length(el.e) - 1)))
    or (not ends_with(el.e, '*') and lower(d.name) = el.e)
  where el.e <> ''),
pol as (
  select k.side, k.repository_name, k.id,
    (trim(policy_name), trim(repository_type), trim(databases), trim(tables), trim(table_type), is_enabled,
     is_recursive, perm_map_list) as content
  from kept k join resolved r using (side, repository_name, id)),
n as (select * from pol where side = 'new'),
o as (select * from pol where side = 'old'),
new_any as (select count(*) > 0 as has from n)
select coalesce(n.repository_name, o.repository_name) as repository_name, coalesce(n.id, o.id) as id,
  case when (select has from new_any) = false then 'same'
       when o.id is null and o.repository_name is null then 'insert'
       when n.id is null and n.repository_name is null then 'delete'
       when n.content is distinct from o.content then 'update' else 'same' end as action
from n full join o on n.repository_name is not distinct from o.repository_name and n.id is not distinct from o.id
"""

# Images of the merge: delete as op 1 (old), insert as op 2 (new), update as op 3 (old) and op 4 (new).
_MERGE_STEPS, _MERGE_FINAL = POLICY_MERGE_SQL.split("\nselect coalesce(n.repository_name", 1)
POLICY_CHANGE_FEED_SQL = _MERGE_STEPS + r""",
merged as (
select coalesce(n.repository_name""" + _MERGE_FINAL.rstrip() + r"""),
vals as (
  select k.side, k.repository_name, k.id, trim(k.policy_name) as policy_name, k.is_enabled,
    trim(k.databases) as databases, trim(k.tables) as tables, trim(k.table_type) as table_type
  from kept k join resolved r using (side, repository_name, id)),
imaged as (select * from (values ('delete', 1, 'old'), ('insert', 2, 'new'), ('update', 3, 'old'),
                                 ('update', 4, 'new')) as t(action, op, side))
select 1::bigint as version, m.repository_name, m.id, i.op, v.policy_name, v.is_enabled, v.databases, v.tables,
  v.table_type
from merged m join imaged i using (action)
join vals v on v.side = i.side and v.repository_name is not distinct from m.repository_name
  and v.id is not distinct from m.id
"""


# Query name to its reference SQL.
_NAMED_ENTRIES_SQL = """
texts as (select distinct acl from lake_objects where acl is not null),
entries as (select acl, trim(e) as entry from (select acl, unnest(string_split(acl, ',')) as e from texts)),
parts as (select acl, starts_with(entry, 'default:') as is_default,
                 string_split(case when starts_with(entry, 'default:') then entry[9:] else entry end, ':') as p from entries),
named as (select acl, is_default, p[1] as principal_type, p[2] as oid, p[3] as perm from parts where len(p) = 3 and p[2] <> '')
"""

STALE_ACCESS_REMOVAL_SQL = f"""
with {_NAMED_ENTRIES_SQL},
stale as (
  select distinct url, principal_type, oid from lake_objects join named using (acl)
  where oid not in (select oid from directory_entries where account_enabled is distinct from false)),
taken as (
  select * from stale s where not exists (
    select 1 from stale a where a.principal_type = s.principal_type and a.oid = s.oid and starts_with(s.url, a.url || '/'))),
reached as (
  select t.url, count(distinct o.url) as n_objects from taken t join stale o using (principal_type, oid)
  where o.url = t.url or starts_with(o.url, t.url || '/') group by t.url)
select url, string_agg(principal_type || ':' || oid || ',default:' || principal_type || ':' || oid, ','
                       order by case principal_type when 'user' then 0 when 'group' then 1 else 2 end, principal_type, oid),
       count(*), any_value(n_objects), 'remove', 'setAccessControlRecursive', 'Pending'
from taken join reached using (url) group by url
"""

TABLE_ACCESS_REPORT_SQL = f"""
with {_NAMED_ENTRIES_SQL},
masks as (select acl, bool_and(contains(p[3], 'r')) as r, bool_and(contains(p[3], 'w')) as w
          from parts where not is_default and p[1] = 'mask' and p[2] = '' group by acl),
held as (
  select acl, principal_type, oid, bool_or(contains(perm, 'r')) and coalesce(any_value(r), true) as reads,
         bool_or(contains(perm, 'w')) and coalesce(any_value(w), true) as writes
  from named left join masks using (acl) where not is_default group by acl, principal_type, oid),
located as (
  select tbl_id, d.name as db_name, tbl_name, regexp_replace(location, '/+$', '') as loc
  from hive_tbls join hive_dbs d using (db_id) join hive_sds using (sd_id)),
tables as (
  select tbl_id, db_name, tbl_name, case
    when regexp_matches(loc, '^abfss?://[^@/]+@[^/]+/') then regexp_replace(loc, '^abfss?://([^@/]+)@([^/]+)(/.*)$', 'https://\\2/\\1\\3')
    when starts_with(loc, 'hdfs://') and contains(loc, '/warehouse')
    then 'https://lake01.dfs.core.example/warehouse' || loc[instr(loc, '/warehouse') + 10:] end as root
  from located),
files as (
  select tbl_id, db_name, tbl_name, acl, count(*) as files, sum(coalesce(content_length, 0)) as bytes
  from tables join lake_objects on url = root or starts_with(url, root || '/') where not is_dir group by all),
totals as (select tbl_id, sum(files) as total from files group by tbl_id)
select tbl_id, db_name, tbl_name, principal_type, oid, (select min(trim(name)) from directory_entries e where e.oid = held.oid),
       any_value(total)::bigint, coalesce(sum(files) filter (reads), 0)::bigint, coalesce(sum(files) filter (writes), 0)::bigint,
       coalesce(sum(bytes) filter (reads), 0)::bigint, coalesce(sum(bytes) filter (writes), 0)::bigint
from files join held using (acl) join totals using (tbl_id) where reads or writes group by tbl_id, db_name, tbl_name, principal_type, held.oid
"""

REFERENCE_SQL = {
    "storage_url_rewrite": STORAGE_URL_REWRITE_SQL,
    "hive_policy_filter": HIVE_POLICY_FILTER_SQL,
    "policy_normalize": POLICY_NORMALIZE_SQL,
    "live_source_stage": LIVE_SOURCE_STAGE_SQL,
    "policy_ingest": POLICY_INGEST_SQL,
    "change_classify": CHANGE_CLASSIFY_SQL,
    "change_range_read": CHANGE_RANGE_READ_SQL,
    "resource_list_explode": RESOURCE_LIST_EXPLODE_SQL,
    "update_net_image": UPDATE_NET_IMAGE_SQL,
    "run_metrics": RUN_METRICS_SQL,
    "transaction_classify": TRANSACTION_CLASSIFY_SQL,
    "duplicate_transactions": DUPLICATE_TRANSACTIONS_SQL,
    "transaction_status_summary": TRANSACTION_STATUS_SUMMARY_SQL,
    "metastore_copy": METASTORE_COPY_SQL,
    "catalog_table_search": CATALOG_TABLE_SEARCH_SQL,
    "acl_explode": ACL_EXPLODE_SQL,
    "orphan_acl_entries": ORPHAN_ACL_ENTRIES_SQL,
    "dead_letter_reprocess": DEAD_LETTER_REPROCESS_SQL,
    "effective_access": EFFECTIVE_ACCESS_SQL,
    "grant_snapshot": GRANT_SNAPSHOT_SQL,
    "table_scope_expand": TABLE_SCOPE_EXPAND_SQL,
    "table_location_lookup": TABLE_LOCATION_LOOKUP_SQL,
    "principal_resolve": PRINCIPAL_RESOLVE_SQL,
    "unresolved_principals": UNRESOLVED_PRINCIPALS_SQL,
    "permission_fold": PERMISSION_FOLD_SQL,
    "rule_of_maximum": RULE_OF_MAXIMUM_SQL,
    "policy_conflict_detect": POLICY_CONFLICT_DETECT_SQL,
    "acl_audit": ACL_AUDIT_SQL,
    "recon_missing": RECON_MISSING_SQL,
    "recon_unexpected": RECON_UNEXPECTED_SQL,
    "granted_path_acls": GRANTED_PATH_ACLS_SQL,
    "database_wildcard_expand": DATABASE_WILDCARD_EXPAND_SQL,
    "database_location_lookup": DATABASE_LOCATION_LOOKUP_SQL,
    "storage_url_split": STORAGE_URL_SPLIT_SQL,
    "inflight_abort": INFLIGHT_ABORT_SQL,
    "acl_apply_counters": ACL_APPLY_COUNTERS_SQL,
    "policy_exclusion_filter": POLICY_EXCLUSION_FILTER_SQL,
    "principal_exclusion": PRINCIPAL_EXCLUSION_SQL,
    "catalog_partition_keys": CATALOG_PARTITION_KEYS_SQL,
    "audit_summary_by_database": AUDIT_SUMMARY_BY_DATABASE_SQL,
    "perm_map_explode": PERM_MAP_EXPLODE_SQL,
    "ace_build": ACE_BUILD_SQL,
    "exact_path_conflicts": EXACT_PATH_CONFLICTS_SQL,
    "txn_new_policy": TXN_NEW_POLICY_SQL,
    "policy_page_flatten": POLICY_PAGE_FLATTEN_SQL,
    "policy_merge": POLICY_MERGE_SQL,
    "policy_change_feed": POLICY_CHANGE_FEED_SQL,
    "stale_access_removal": STALE_ACCESS_REMOVAL_SQL,
    "table_access_report": TABLE_ACCESS_REPORT_SQL,
}
