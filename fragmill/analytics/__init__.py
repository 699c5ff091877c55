"""Reports on teams, rounds, players, weapons, grenades and positions."""
