"""Models trained on play-by-play data: probabilities, expected points and team style clusters."""
