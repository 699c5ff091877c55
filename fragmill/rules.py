"""Constants for game rules and telemetry labels."""

T = "t"
CT = "ct"
SIDES = (T, CT)

TEAM_SIZE = 5
HALF_LENGTH = 12
TICKS_PER_SECOND = 64

# Radius of a smoke cloud, in map units.
SMOKE_RADIUS = 120.0

# Values of `player_state.team_name` for the two sides.
T_TEAM_NAME = "TERRORIST"
CT_TEAM_NAME = "CT"

# Values of `event_log.event_name`.
WEAPON_FIRE = "weapon_fire"
PLAYER_HURT = "player_hurt"
HE_DETONATE = "hegrenade_detonate"
FLASH_DETONATE = "flashbang_detonate"
BOMB_PLANTED = "bomb_planted"

# Values of `weapon` for HE grenade damage and fire damage.
HE_WEAPON = "hegrenade"
FIRE_WEAPON = "inferno"
