-- Accounts with the sorted distinct names of their assigned classes.
SELECT a.user_id, a.name, a.email, a.role, a.phone, a.active, a.last_login, a.login_ip, a.teacher_id, a.staff_no,
       a.specialty,
       (SELECT string_agg(DISTINCT c.name, ', ' ORDER BY c.name COLLATE "binary")
        FROM class_teachers ct JOIN school_classes c USING (class_id) WHERE ct.teacher_id = a.teacher_id) AS class_names
FROM accounts a
