with labels as (
  select source_relation, kind, coalesce(user_id, organization_id) as owner_id, string_agg(label, ', ' order by label) as names
  from record_label
  where is_deleted is distinct from true and kind in ('user_tag', 'organization_tag', 'domain_name')
  group by all
)
select u.source_relation, u.id as updater_user_id, u.name as updater_name, u.role as updater_role, u.email as updater_email,
  u.external_id as updater_external_id, u.locale as updater_locale, u.active as updater_is_active, t.names as updater_user_tags,
  u.last_login_at as updater_last_login_at, u.time_zone as updater_time_zone, o.id as updater_organization_id,
  d.names as updater_organization_domain_names, g.names as updater_organization_organization_tags
from users u
left join (select distinct source_relation, id from organization) o on o.source_relation = u.source_relation and o.id = u.organization_id
left join labels t on t.kind = 'user_tag' and t.source_relation = u.source_relation and t.owner_id = u.id
left join labels d on d.kind = 'domain_name' and d.source_relation = o.source_relation and d.owner_id = o.id
left join labels g on g.kind = 'organization_tag' and g.source_relation = o.source_relation and g.owner_id = o.id
