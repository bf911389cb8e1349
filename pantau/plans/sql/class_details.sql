-- Per class: active students and all teachers, nested and ordered by name ignoring case.
SELECT c.class_id, c.name, c.level_name, c.school_year,
       coalesce((SELECT list({'student_id': s.student_id, 'name': s.name} ORDER BY lower(s.name), s.student_id)
                 FROM students s WHERE s.class_id = c.class_id AND s.active), []) AS students,
       coalesce((SELECT list({'teacher_id': ct.teacher_id,
                              'name': (SELECT min_by(a.name, a.user_id) FROM accounts a WHERE a.teacher_id = ct.teacher_id),
                              'homeroom': ct.homeroom}
                             ORDER BY lower((SELECT min_by(a.name, a.user_id) FROM accounts a WHERE a.teacher_id = ct.teacher_id)),
                                      ct.teacher_id)
                 FROM class_teachers ct WHERE ct.class_id = c.class_id), []) AS teachers
FROM school_classes c
