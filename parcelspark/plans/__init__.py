"""Multi-step jobs: featurising, training, scoring, feature selection and market views."""
