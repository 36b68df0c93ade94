-- Tickets with recipient, requester phone, organization details, tags, mail domains, brand and form names.
WITH live AS (
    SELECT * FROM record_label WHERE NOT coalesce(is_deleted, false)
), user_tags AS (
    SELECT source_relation, user_id, string_agg(label, ', ' ORDER BY label) AS names FROM live WHERE kind = 'user_tag' GROUP BY ALL
), organization_tags AS (
    SELECT source_relation, organization_id, string_agg(label, ', ' ORDER BY label) AS names FROM live WHERE kind = 'organization_tag' GROUP BY ALL
), domains AS (
    SELECT source_relation, organization_id, string_agg(label, ', ' ORDER BY label) AS names FROM live WHERE kind = 'domain_name' GROUP BY ALL
), newest AS (
    SELECT source_relation, kind, coalesce(brand_id, ticket_form_id) AS about, label
    FROM live WHERE kind IN ('brand', 'ticket_form')
    QUALIFY row_number() OVER (PARTITION BY source_relation, kind, about ORDER BY updated_at DESC, id DESC) = 1
)
SELECT t.source_relation, t.id AS ticket_id, lower(t.recipient) AS recipient_address, u.phone AS requester_phone,
       o.details AS organization_details, ut.names AS requester_tags, ot.names AS organization_tags,
       d.names AS organization_domain_names, b.label AS brand_name, f.label AS ticket_form_name
FROM ticket t
LEFT JOIN users u ON u.source_relation = t.source_relation AND u.id = t.requester_id
LEFT JOIN organization o ON o.source_relation = t.source_relation AND o.id = t.organization_id
LEFT JOIN user_tags ut ON ut.source_relation = t.source_relation AND ut.user_id = t.requester_id
LEFT JOIN organization_tags ot ON ot.source_relation = t.source_relation AND ot.organization_id = t.organization_id
LEFT JOIN domains d ON d.source_relation = t.source_relation AND d.organization_id = t.organization_id
LEFT JOIN newest b ON b.kind = 'brand' AND b.source_relation = t.source_relation AND b.about = t.brand_id
LEFT JOIN newest f ON f.kind = 'ticket_form' AND f.source_relation = t.source_relation AND f.about = t.ticket_form_id
