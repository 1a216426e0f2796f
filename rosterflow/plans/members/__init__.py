"""Cross-source member jobs: profiles, funnel analysis and identity resolution."""
