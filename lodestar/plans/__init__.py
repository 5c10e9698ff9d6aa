"""The warehouse itself: staging models, marts, reports, declared checks, the refresh."""
