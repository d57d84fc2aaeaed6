SELECT batch_id,
       CASE WHEN bool_or(status <> 'ok') THEN 'file_rejected'
            WHEN batch_id IN (SELECT batch_id FROM failed_checks) THEN 'validation_failed'
            ELSE 'stored' END AS status
FROM file_audits
GROUP BY batch_id
