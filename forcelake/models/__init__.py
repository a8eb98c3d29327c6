"""Models trained on the measurements. Training and scoring are both distributed."""
