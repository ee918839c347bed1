"""End-to-end jobs: each reads its inputs from paths, runs operators and models, and writes its outputs."""
