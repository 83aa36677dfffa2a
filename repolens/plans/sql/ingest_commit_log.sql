SELECT hash, author, time, project, story, message, files FROM commits
