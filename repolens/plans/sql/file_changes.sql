SELECT hash, author, time, project, story, pos, path, added, removed FROM changes
