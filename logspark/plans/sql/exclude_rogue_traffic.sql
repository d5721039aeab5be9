SELECT id FROM request_log WHERE rogue = 0 AND robot = ''
