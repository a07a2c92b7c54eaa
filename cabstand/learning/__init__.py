"""Machine learning models for trip data. Each is trained on earlier trips and evaluated on a later holdout set."""
