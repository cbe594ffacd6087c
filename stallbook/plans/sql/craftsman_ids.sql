SELECT craftsman_name, craftsman_email, min(craftsman_id) AS craftsman FROM d_craftsman GROUP BY ALL
