"""Multi-step jobs: model training and scoring, exports, scheduled refreshes."""
