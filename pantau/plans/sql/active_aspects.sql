-- Active development aspects.
SELECT aspect_id, name, code, description, weight FROM aspects WHERE active
