"""Column groups shared across the library."""

PLAY_KEY = ("game_id", "play_id")

# A play that crosses midnight counts as two dated plays, each with its own snap.
DATED_PLAY_KEY = (*PLAY_KEY, "play_date")

PLAYER_PLAY_KEY = (*PLAY_KEY, "player_id")

# A track is one player's frames within one dated play.
TRACK_KEY = (*PLAYER_PLAY_KEY, "play_date")

FRAME_KEY = (*PLAYER_PLAY_KEY, "frame_id")

MOVEMENT_MEASURES = (
    "mean_speed",
    "max_speed",
    "mean_acceleration",
    "max_acceleration",
    "total_distance",
    "mean_direction",
    "change_in_direction",
)
MEASURES = ("final_x", "final_y", *MOVEMENT_MEASURES)

MOTION_FLAGS = ("in_motion_at_ball_snap", "shift_since_lineset")
OUTCOME_FLAGS = ("was_targeted_receiver", "had_rush_attempt")

PLAY_CATEGORIES = ("offense_formation", "receiver_alignment")
CATEGORIES = (*PLAY_CATEGORIES, "roster_position")

# These come first in the feature vector, followed by one block per categorical column.
NUMERIC_FEATURES = (*MEASURES, "shift_numeric", "in_motion_numeric")

TEAM_MEASURES = (
    "num_wr_left",
    "num_wr_right",
    "rb_avg_depth",
    "num_players_in_motion",
    "offense_horizontal_spread",
    "team_total_distance",
    "avg_ol_x",
    "avg_te_x",
    "te_position_relative_to_ol",
)

# Floating-point sums vary slightly with row order, so measures are compared to this many decimals.
COMPARISON_DECIMALS = 9
