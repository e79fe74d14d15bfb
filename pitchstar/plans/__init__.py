"""Load plans that write the star: history, increments, replays and refreshes."""
