"""What every job needs from its surroundings: a session, shared scratch space and storage."""
