"""Team, player and situational analytics over fact tables or play-by-play data, whether stored or computed on the fly."""
