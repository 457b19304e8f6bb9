SELECT * FROM play_history
