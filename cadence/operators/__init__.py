"""DataFrame operators of the play-event analytics."""
