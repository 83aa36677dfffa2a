SELECT hash, project || '-' || CAST(story AS VARCHAR) AS story_id FROM commits
