SELECT craftsman_name, craftsman_email,
    if(fed, w.craftsman_address, d.craftsman_address) AS craftsman_address,
    if(fed, w.craftsman_birthday, d.craftsman_birthday) AS craftsman_birthday,
    if(fed, TIMESTAMP '2025-02-01 03:00:00', d.load_dttm) AS load_dttm,
    craftsman_id AS stored_id,
    if(fed, if(craftsman_id IS NULL, 'inserted', 'updated'), 'kept') AS action,
    w.craftsman_address IS DISTINCT FROM d.craftsman_address
        OR w.craftsman_birthday IS DISTINCT FROM d.craftsman_birthday AS differs
FROM d_craftsman d
FULL JOIN (SELECT *, true AS fed FROM $winning_craftsmen) w USING (craftsman_name, craftsman_email)
