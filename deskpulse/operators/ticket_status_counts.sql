-- Ticket counts per account by current status, problem type and soft deletion.
SELECT source_relation,
       count(*) FILTER (WHERE status = 'new') AS new_ticket_count,
       count(*) FILTER (WHERE status = 'hold') AS hold_ticket_count,
       count(*) FILTER (WHERE status = 'open') AS open_ticket_count,
       count(*) FILTER (WHERE status = 'pending') AS pending_ticket_count,
       count(*) FILTER (WHERE status IN ('solved', 'closed')) AS solved_ticket_count,
       count(*) FILTER (WHERE type = 'problem') AS problem_ticket_count,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('solved', 'closed')) AS unsolved_ticket_count,
       count(*) FILTER (WHERE is_deleted) AS deleted_ticket_count
FROM ticket
GROUP BY source_relation
