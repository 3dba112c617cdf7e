SELECT case_id, clue_id, description, discovery_date FROM clues
