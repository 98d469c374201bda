"""Models trained with MLlib. State that scales with the number of users or listings is stored in tables and joined."""
