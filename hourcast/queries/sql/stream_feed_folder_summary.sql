-- uses: feed_folder_summary
SELECT * FROM feed_folder_summary
