SELECT json_object('id', id, 'action', action)::VARCHAR AS value FROM actions
